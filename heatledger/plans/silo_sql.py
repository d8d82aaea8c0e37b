"""DuckDB SQL equivalents of the queries in `heatledger.plans.silo`."""

from heatledger.plans.shared_sql import WITH_SHARED

_WITH_CYCLES = f"""{WITH_SHARED},
cycles AS (
    SELECT *, lead(refill_date) OVER (PARTITION BY edificio_id ORDER BY refill_date)
              AS next_refill_date
    FROM (SELECT edificio_id, refill_date FROM silo_refills
          UNION SELECT edificio_id, refill_date FROM params)
    WHERE refill_date IS NOT NULL
)"""

KPI_SILO_AUTONOMY = f"{WITH_SHARED} SELECT * FROM silo_rows"

SILO_AUTONOMY_PERCENT = f"""{WITH_SHARED}
SELECT edificio_id, day, biomass_kwh AS use_kwh, used_kwh, full_kwh, remaining_kwh, remaining_pct
FROM silo_days"""

SILO_LEVEL_ALL_REFILLS = f"""{_WITH_CYCLES}
SELECT d.edificio_id, day, c.refill_date,
       if(biomass_kwh IS NULL, NULL,
          full_kwh - sum(biomass_kwh) OVER (PARTITION BY d.edificio_id, c.refill_date ORDER BY day))
           AS remaining_kwh
FROM meter_days d
ASOF JOIN cycles c ON c.edificio_id = d.edificio_id AND d.day >= c.refill_date
JOIN silos s ON s.edificio_id = d.edificio_id"""

SILO_REFILL_CYCLES = f"""{_WITH_CYCLES}
SELECT u.*, used_kwh / nullif(fuel_kwh_per_kg, 0) AS used_kg,
       100 * used_kg / nullif(silo_capacity_kg, 0) AS used_pct
FROM (
    SELECT c.*, (next_refill_date - refill_date)::INT AS cycle_days,
           count(biomass_kwh)::INT AS metered_days, coalesce(sum(biomass_kwh), 0) AS used_kwh
    FROM cycles c LEFT JOIN meter_days d
      ON d.edificio_id = c.edificio_id AND day >= refill_date
     AND day < coalesce(next_refill_date, DATE 'infinity')
    GROUP BY ALL
) u JOIN params USING (edificio_id)"""

SILO_DAYS_LEFT = f"""{_WITH_CYCLES}
SELECT *, greatest(remaining_kwh, 0) / nullif(daily_kwh, 0) AS days_left
FROM (
    SELECT edificio_id, c.refill_date,
           full_kwh - (SELECT coalesce(sum(biomass_kwh), 0) FROM meter_days d
                       WHERE d.edificio_id = c.edificio_id
                         AND day BETWEEN c.refill_date AND DATE '2022-09-14') AS remaining_kwh,
           (SELECT avg(biomass_kwh) FROM meter_days d
            WHERE d.edificio_id = c.edificio_id
              AND day BETWEEN DATE '2022-09-01' AND DATE '2022-09-14') AS daily_kwh
    FROM (SELECT edificio_id, max(refill_date) AS refill_date FROM cycles
          WHERE refill_date <= DATE '2022-09-15' GROUP BY ALL) c
    JOIN silos USING (edificio_id) WHERE full_kwh > 0
)"""

SILO_DELIVERY_SCHEDULE = f"""{WITH_SHARED},
numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY edificio_id ORDER BY day) AS day_no
    FROM meter_days WHERE biomass_kwh IS NOT NULL
),
evenings AS (
    WITH RECURSIVE stock AS (
        SELECT edificio_id, full_kwh, 0::BIGINT AS day_no, NULL::DATE AS day, full_kwh AS stock_kwh
        FROM silos WHERE full_kwh > 0
        UNION ALL
        SELECT s.edificio_id, full_kwh, n.day_no, n.day,
               if(stock_kwh < full_kwh / 5, full_kwh, stock_kwh) - biomass_kwh
        FROM stock s JOIN numbered n ON n.edificio_id = s.edificio_id AND n.day_no = s.day_no + 1
    )
    SELECT * FROM stock
)
SELECT edificio_id, row_number() OVER (PARTITION BY edificio_id ORDER BY day)::INT AS delivery_no,
       day, stock_kwh, (full_kwh - stock_kwh) / fuel_kwh_per_kg AS delivered_kg
FROM evenings JOIN params USING (edificio_id) WHERE stock_kwh < full_kwh / 5"""
