"""DuckDB SQL equivalents of the queries in `heatledger.plans.quality`."""

from heatledger.plans.shared_sql import WITH_SHARED
from heatledger.schemas import MEASURES

VALIDATE_TELEMETRY = f"""
SELECT r.edificio_id,
       date_trunc('month', make_timestamp(epoch_us(time_index)))::DATE AS month_start,
       CASE WHEN p.edificio_id IS NULL THEN 'unknown_building'
            WHEN entity_id IS DISTINCT FROM meter_entity AND entity_id NOT LIKE '%:vent'
                 THEN 'unknown_device'
            WHEN {" OR ".join(f"NOT isfinite({name})" for name in MEASURES)} THEN 'not_finite'
            WHEN coalesce({", ".join(MEASURES)}) IS NULL THEN 'empty'
            WHEN termica_primario_1 < 0 OR termica_primario_2 < 0
                 OR temperatura_ambiente NOT BETWEEN -30 AND 60
                 OR humedad_relativa NOT BETWEEN 0 AND 100
                 OR nivel_co2 NOT BETWEEN 0 AND 10000 THEN 'out_of_range'
            ELSE 'ok' END AS verdict,
       count(*) AS n_rows, count(DISTINCT entity_id) AS n_devices
FROM etbuilding r LEFT JOIN building_params p ON p.edificio_id = r.edificio_id
GROUP BY ALL"""

VALIDATE_BUILDING_PARAMS = f"""{WITH_SHARED},
problems AS (
    SELECT edificio_id, 'missing_value' AS problem FROM params
    WHERE meter_entity IS NULL
       OR (area_m2 + baseline_kwh_m2 + temp_min_summer + temp_max_summer + temp_min_winter
           + temp_max_winter + rh_min_summer + rh_max_summer + rh_min_winter + rh_max_winter
           + co2_max + summer_after_doy + winter_from_doy + price_eur_kwh + gas_scale
           + gas_kg_per_kwh + baseline_kg_per_kwh) IS NULL
    UNION ALL
    SELECT edificio_id, 'incomplete_silo' FROM params
    WHERE (refill_date IS NULL) <> (silo_capacity_kg IS NULL)
       OR (refill_date IS NULL) <> (fuel_kwh_per_kg IS NULL)
    UNION ALL
    SELECT edificio_id, 'not_positive' FROM params
    WHERE area_m2 <= 0 OR baseline_kwh_m2 <= 0 OR silo_capacity_kg <= 0 OR fuel_kwh_per_kg <= 0
    UNION ALL
    SELECT edificio_id, 'band_inverted' FROM params
    WHERE temp_min_summer > temp_max_summer OR temp_min_winter > temp_max_winter
       OR rh_min_summer > rh_max_summer OR rh_min_winter > rh_max_winter
    UNION ALL
    SELECT edificio_id, 'season_inverted' FROM params WHERE summer_after_doy >= winter_from_doy
    UNION ALL
    SELECT edificio_id, 'meter_silent' FROM params ANTI JOIN meter_rows USING (edificio_id)
    UNION ALL
    SELECT DISTINCT edificio_id, 'unregistered' FROM readings ANTI JOIN params USING (edificio_id)
)
SELECT *, (SELECT count(*) FROM readings r WHERE r.edificio_id = p.edificio_id) AS n_readings
FROM problems p"""

COUNTER_USE_RECONCILIATION = f"""{WITH_SHARED}
SELECT edificio_id, counter, month_start, n_days, monthly_range_kwh, daily_ranges_kwh, rises_kwh
FROM (
    SELECT edificio_id, counter, date_trunc('month', time_index)::DATE AS month_start,
           max(kwh) - min(kwh) AS monthly_range_kwh
    FROM counter_values GROUP BY ALL
) JOIN (
    SELECT edificio_id, counter, date_trunc('month', day)::DATE AS month_start,
           count(*)::INT AS n_days, sum(kwh) AS daily_ranges_kwh
    FROM (SELECT edificio_id, counter, time_index::DATE AS day, max(kwh) - min(kwh) AS kwh
          FROM counter_values GROUP BY ALL)
    GROUP BY ALL
) USING (edificio_id, counter, month_start) JOIN (
    SELECT edificio_id, counter, date_trunc('month', time_index)::DATE AS month_start,
           sum(if(kwh > previous_kwh, kwh - previous_kwh, 0)) AS rises_kwh
    FROM counter_steps GROUP BY ALL
) USING (edificio_id, counter, month_start)"""

METER_RESETS = f"""{WITH_SHARED}
SELECT edificio_id, counter, time_index, previous_time, previous_kwh, kwh AS value_kwh,
       CASE WHEN next_kwh >= previous_kwh THEN 'glitch'
            WHEN next_kwh < previous_kwh THEN 'reset' ELSE 'open' END AS kind
FROM counter_steps WHERE kwh < previous_kwh"""

REPORTING_GAPS = f"""{WITH_SHARED}
SELECT edificio_id, entity_id, gap_start, gap_end, micros / 1e6 AS gap_seconds,
       usual / 1e6 AS usual_seconds
FROM (
    SELECT *, median(micros) OVER (PARTITION BY edificio_id, entity_id) AS usual
    FROM (
        SELECT *, (epoch_us(gap_end) - epoch_us(gap_start))::DOUBLE AS micros
        FROM (
            SELECT edificio_id, entity_id, time_index AS gap_end,
                   lag(time_index) OVER (PARTITION BY edificio_id, entity_id
                                         ORDER BY time_index) AS gap_start
            FROM (SELECT DISTINCT edificio_id, entity_id, time_index FROM readings)
        )
    )
) WHERE micros > 3 * usual"""

STUCK_SENSORS = f"""{WITH_SHARED},
points AS (
    SELECT edificio_id, entity_id, gauge, time_index, max(value) AS value
    FROM (SELECT edificio_id, entity_id, time_index,
                 unnest(['temperatura_ambiente', 'humedad_relativa', 'nivel_co2']) AS gauge,
                 unnest([temperatura_ambiente, humedad_relativa, nivel_co2]) AS value
          FROM sensor_rows)
    WHERE value IS NOT NULL GROUP BY ALL
)
SELECT edificio_id, entity_id, gauge, min(time_index) AS first_time, max(time_index) AS last_time,
       count(*) AS n_instants, value AS stuck_value
FROM (
    SELECT *, row_number() OVER (PARTITION BY edificio_id, entity_id, gauge ORDER BY time_index)
              - row_number() OVER (PARTITION BY edificio_id, entity_id, gauge, value
                                   ORDER BY time_index) AS run
    FROM points
)
GROUP BY edificio_id, entity_id, gauge, value, run
HAVING count(*) >= 6 AND max(time_index) >= min(time_index) + INTERVAL 6 HOUR"""

DWELLING_CODE_COLLISIONS = f"""{WITH_SHARED}
SELECT edificio_id, v, count(DISTINCT entity_id) AS n_sensors,
       array_to_string(list_sort(list(DISTINCT entity_id)), ',') AS entity_ids,
       count(*) AS sensor_hours, count(DISTINCT hour_start) AS clock_hours,
       count(DISTINCT hour_start) FILTER (together > 1) AS shared_hours
FROM (
    SELECT *, count(*) OVER (PARTITION BY edificio_id, v, hour_start) AS together
    FROM (SELECT DISTINCT edificio_id, v, entity_id, hour_start FROM sensor_rows)
)
GROUP BY edificio_id, v HAVING count(DISTINCT entity_id) > 1"""
