"""DuckDB SQL equivalents of the queries in `heatledger.plans.heat_use`."""

from heatledger.plans.shared_sql import WITH_SHARED

DAILY_COUNTER_USE = f"""{WITH_SHARED}
SELECT *, if(biomass_kwh IS NULL, NULL, sum(biomass_kwh) OVER w) AS biomass_total_kwh,
       if(gas_kwh IS NULL, NULL, sum(gas_kwh) OVER w) AS gas_total_kwh
FROM meter_days WINDOW w AS (PARTITION BY edificio_id ORDER BY day)"""

MONTHLY_COUNTER_USE = f"""{WITH_SHARED}
SELECT edificio_id, month_start, n_days, biomass_kwh, gas_kwh, use_kwh AS total_kwh,
       100 * biomass_kwh / nullif(use_kwh, 0) AS biomass_pct
FROM ledger"""

RESET_SAFE_DAILY_USE = f"""{WITH_SHARED}
SELECT edificio_id, counter, time_index::DATE AS day,
       sum(if(kwh > previous_kwh, kwh - previous_kwh, 0)) AS use_kwh,
       count(*) FILTER (kwh < previous_kwh) AS n_falls
FROM counter_steps GROUP BY ALL"""

INTERPOLATED_DAILY_USE = f"""{WITH_SHARED},
calendar AS (
    SELECT edificio_id, counter,
           unnest(generate_series(min(time_index)::DATE, max(time_index)::DATE, INTERVAL 1 DAY))
               AS midnight
    FROM counter_steps GROUP BY edificio_id, counter
)
SELECT c.edificio_id, c.counter, midnight::DATE AS day,
       sum(if(kwh > previous_kwh,
              (kwh - previous_kwh)
              * (epoch_us(least(time_index, midnight + INTERVAL 1 DAY))
                 - epoch_us(greatest(previous_time, midnight)))
              / (epoch_us(time_index) - epoch_us(previous_time)), 0)) AS use_kwh,
       bool_or(time_index::DATE = midnight::DATE) AS has_reading
FROM calendar c JOIN counter_steps s
  ON s.edificio_id = c.edificio_id AND s.counter = c.counter AND time_index >= midnight
 AND coalesce(previous_time, time_index) < midnight + INTERVAL 1 DAY
GROUP BY c.edificio_id, c.counter, midnight"""

ENERGY_INTENSITY_RANKING = f"""{WITH_SHARED}
SELECT *, rank() OVER (PARTITION BY month_start ORDER BY kwh_m2 DESC) AS intensity_rank,
       count(*) OVER (PARTITION BY month_start) AS n_buildings,
       median(kwh_m2) OVER (PARTITION BY month_start) AS median_kwh_m2
FROM (SELECT month_start, edificio_id, use_kwh / area_m2 AS kwh_m2
      FROM ledger WHERE use_kwh IS NOT NULL AND area_m2 > 0)"""

ABNORMAL_DAILY_USE = f"""{WITH_SHARED},
uses AS (SELECT edificio_id, day, biomass_kwh + gas_kwh AS use_kwh FROM meter_days)
SELECT *, use_kwh / median_kwh AS ratio
FROM (
    SELECT d.edificio_id, d.day, d.use_kwh, median(h.use_kwh) AS median_kwh,
           count(h.use_kwh)::INT AS n_history
    FROM uses d JOIN uses h
      ON h.edificio_id = d.edificio_id AND h.day BETWEEN d.day - 28 AND d.day - 1
    GROUP BY ALL
) WHERE n_history >= 14 AND median_kwh > 0 AND use_kwh > 2 * median_kwh"""

GAS_FALLBACK_EPISODES = f"""{WITH_SHARED}
SELECT edificio_id, min(day) AS first_day, max(day) AS last_day, count(*)::INT AS n_days,
       sum(gas) AS gas_kwh, sum(gas) * gas_scale * gas_kg_per_kwh AS co2_kg
FROM (
    SELECT edificio_id, day, gas_kwh AS gas, gas_scale, gas_kg_per_kwh,
           day - row_number() OVER (PARTITION BY edificio_id ORDER BY day)::INT AS run
    FROM meter_days JOIN params USING (edificio_id)
    WHERE silo_capacity_kg > 0 AND biomass_kwh = 0 AND gas_kwh > 0
) GROUP BY edificio_id, run, gas_scale, gas_kg_per_kwh"""
