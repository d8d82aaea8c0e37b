"""Common table expressions (CTEs) shared by all DuckDB queries.

The queries expect a view with the same name as each input table and return naive UTC timestamps.
"""

from heatledger.schemas import BUILDING_PARAMS, DOUBLE, MEASURES


def _nullify_non_finite_sql(*columns: str) -> str:
    return ", ".join(
        f"CASE WHEN isfinite({name}) THEN {name} END AS {name}" for name in columns
    )


WITH_SHARED = f"""
WITH readings AS (
    SELECT edificio_id, entity_id, make_timestamp(epoch_us(time_index)) AS time_index,
           {_nullify_non_finite_sql(*MEASURES)}, make_timestamp(epoch_us(received_at)) AS received_at
    FROM etbuilding
),
params AS (
    SELECT * REPLACE ({_nullify_non_finite_sql(*(f.name for f in BUILDING_PARAMS if f.dataType == DOUBLE))})
    FROM building_params
),
weights AS (SELECT profile, month, {_nullify_non_finite_sql("weight")} FROM month_profiles),
stored_edi AS (SELECT * REPLACE (make_timestamp(epoch_us(time)) AS time) FROM kpi_edi),
stored_viv AS (SELECT * REPLACE (make_timestamp(epoch_us(time)) AS time) FROM kpi_viv),

meter_rows AS (
    SELECT r.* FROM readings r
    JOIN params p ON p.edificio_id = r.edificio_id AND p.meter_entity = r.entity_id
),
meter_days AS (
    SELECT edificio_id, time_index::DATE AS day, count(*) AS n_rows,
           max(termica_primario_1) - min(termica_primario_1) AS biomass_kwh,
           max(termica_primario_2) - min(termica_primario_2) AS gas_kwh
    FROM meter_rows GROUP BY ALL
),
counter_values AS (
    SELECT * FROM (
        SELECT edificio_id, 'biomass' AS counter, time_index, termica_primario_1 AS kwh
        FROM meter_rows
        UNION ALL
        SELECT edificio_id, 'gas', time_index, termica_primario_2 FROM meter_rows
    ) WHERE kwh IS NOT NULL
),
counter_steps AS (
    SELECT *, lag(time_index) OVER w AS previous_time, lag(kwh) OVER w AS previous_kwh,
           lead(kwh) OVER w AS next_kwh
    FROM (SELECT edificio_id, counter, time_index, max(kwh) AS kwh FROM counter_values GROUP BY ALL)
    WINDOW w AS (PARTITION BY edificio_id, counter ORDER BY time_index)
),

silos AS (SELECT *, trunc(silo_capacity_kg * fuel_kwh_per_kg) AS full_kwh FROM params),
silo_days AS (
    SELECT *, full_kwh - used_kwh AS remaining_kwh,
           100 * (full_kwh - used_kwh) / nullif(full_kwh, 0) AS remaining_pct
    FROM (
        SELECT edificio_id, day, biomass_kwh, full_kwh,
               CASE WHEN biomass_kwh IS NOT NULL
                    THEN sum(biomass_kwh) OVER (PARTITION BY edificio_id ORDER BY day)
               END AS used_kwh
        FROM meter_days JOIN silos USING (edificio_id) WHERE day >= refill_date
    )
),
silo_rows AS (
    SELECT edificio_id, 'KPI_03' AS kpi_id, strftime(day, '%m-%d') AS fecha,
           remaining_kwh AS v_01, day::TIMESTAMP AS time
    FROM silo_days
),

requested AS (
    SELECT edificio_id, kpi_id, max(as_of) AS as_of
    FROM run_requests JOIN params USING (edificio_id) GROUP BY ALL
),
-- Meter rows once for each period that they fall in.
scoped_meter_rows AS (
    SELECT 'history' AS scope, * FROM meter_rows
    UNION ALL
    SELECT 'trailing year', * FROM meter_rows
    WHERE time_index BETWEEN TIMESTAMP '2021-08-31' AND TIMESTAMP '2022-08-31'
    UNION ALL
    SELECT 'requested ' || kpi_id, m.* FROM meter_rows m JOIN requested USING (edificio_id)
    WHERE time_index BETWEEN date_trunc('month', as_of) - INTERVAL 366 DAY
                         AND date_trunc('month', as_of) - INTERVAL 1 DAY
),
scoped_ledger AS (
    SELECT *, (baseline_kwh - use_kwh) / nullif(baseline_kwh, 0) * 100 AS saving_pct,
           (baseline_kwh - use_kwh) * price_eur_kwh AS saving_eur,
           (baseline_kg - actual_kg) / nullif(baseline_kg, 0) * 100 AS reduction_pct,
           (baseline_kg - actual_kg) / 1000 AS avoided_tonnes
    FROM (
        SELECT m.*, p.* EXCLUDE (edificio_id), e.weight AS energy_weight, c.weight AS co2_weight,
               biomass_kwh + gas_kwh AS use_kwh,
               area_m2 * baseline_kwh_m2 * e.weight AS baseline_kwh,
               gas_kwh * gas_scale * gas_kg_per_kwh AS actual_kg,
               area_m2 * baseline_kwh_m2 * c.weight * baseline_kg_per_kwh AS baseline_kg
        FROM (
            SELECT scope, edificio_id, date_trunc('month', time_index)::DATE AS month_start,
                   count(DISTINCT time_index::DATE)::INT AS n_days,
                   max(termica_primario_1) - min(termica_primario_1) AS biomass_kwh,
                   max(termica_primario_2) - min(termica_primario_2) AS gas_kwh
            FROM scoped_meter_rows GROUP BY ALL
        ) m
        JOIN params p USING (edificio_id)
        LEFT JOIN weights e ON e.profile = 'energy' AND e.month = month(month_start)
        LEFT JOIN weights c ON c.profile = 'co2' AND c.month = month(month_start)
    )
),
ledger AS (SELECT * EXCLUDE (scope) FROM scoped_ledger WHERE scope = 'history'),
scoped_monthly_rows AS (
    SELECT scope, edificio_id, 'KPI_19' AS kpi_id, strftime(month_start, '%Y-%m') AS fecha,
           saving_pct AS v_01, saving_eur AS v_02, month_start::TIMESTAMP AS time
    FROM scoped_ledger
    UNION ALL
    SELECT scope, edificio_id, 'KPI_20', strftime(month_start, '%Y-%m'),
           reduction_pct, avoided_tonnes, month_start::TIMESTAMP
    FROM scoped_ledger
),
monthly_rows AS (SELECT * EXCLUDE (scope) FROM scoped_monthly_rows WHERE scope = 'trailing year'),
annual AS (
    SELECT *, (baseline_kwh - use_kwh) / nullif(baseline_kwh, 0) * 100 AS saving_pct,
           (baseline_kwh - use_kwh) * price_eur_kwh AS saving_eur,
           (baseline_kg - actual_kg) / nullif(baseline_kg, 0) * 100 AS reduction_pct,
           (baseline_kg - actual_kg) / 1000 AS avoided_tonnes
    FROM (
        SELECT edificio_id, price_eur_kwh,
               count(l.use_kwh + l.baseline_kwh)::INT AS energy_months,
               sum(l.use_kwh) FILTER (l.baseline_kwh IS NOT NULL) AS use_kwh,
               sum(l.baseline_kwh) FILTER (l.use_kwh IS NOT NULL) AS baseline_kwh,
               count(l.actual_kg + l.baseline_kg)::INT AS co2_months,
               sum(l.actual_kg) FILTER (l.baseline_kg IS NOT NULL) AS actual_kg,
               sum(l.baseline_kg) FILTER (l.actual_kg IS NOT NULL) AS baseline_kg
        FROM ledger l WHERE month_start BETWEEN DATE '2021-09-01' AND DATE '2022-08-01'
        GROUP BY ALL
    )
),

sensor_rows AS (
    SELECT *, substr(entity_id, 13, 5) AS v, date_trunc('hour', time_index) AS hour_start
    FROM readings WHERE entity_id LIKE '%:vent'
),
-- Sensor rows once for each period and calendar that they are counted in.
scoped_sensor_rows AS (
    SELECT 'history' AS scope, *, time_index::DATE AS day FROM sensor_rows
    UNION ALL
    SELECT 'local', *, timezone('Europe/Madrid', timezone('UTC', hour_start))::DATE
    FROM sensor_rows
    UNION ALL
    SELECT 'week', *, time_index::DATE FROM sensor_rows
    WHERE time_index BETWEEN TIMESTAMP '2022-08-13' AND TIMESTAMP '2022-08-20'
    UNION ALL
    SELECT 'requested', s.*, time_index::DATE FROM sensor_rows s JOIN requested USING (edificio_id)
    WHERE kpi_id = 'KPI_06' AND time_index BETWEEN as_of - INTERVAL 7 DAY AND as_of::TIMESTAMP
),
scoped_hours AS (
    SELECT *, coalesce(mean_temp < temp_min OR mean_temp > temp_max OR mean_rh < rh_min
                       OR mean_rh > rh_max OR mean_co2 > co2_max, false)::INT AS discomfort
    FROM (
        SELECT h.*, co2_max, temp_min_winter,
               CASE WHEN summer_after_doy < dayofyear(day) AND dayofyear(day) < winter_from_doy
                    THEN 'verano' ELSE 'invierno' END AS season,
               if(season = 'verano', temp_min_summer, temp_min_winter) AS temp_min,
               if(season = 'verano', temp_max_summer, temp_max_winter) AS temp_max,
               if(season = 'verano', rh_min_summer, rh_min_winter) AS rh_min,
               if(season = 'verano', rh_max_summer, rh_max_winter) AS rh_max
        FROM (
            SELECT scope, edificio_id, entity_id, v, hour_start, day,
                   avg(temperatura_ambiente) AS mean_temp, avg(humedad_relativa) AS mean_rh,
                   avg(nivel_co2) AS mean_co2
            FROM scoped_sensor_rows GROUP BY ALL
        ) h JOIN params USING (edificio_id)
    )
),
hours AS (SELECT * EXCLUDE (scope) FROM scoped_hours WHERE scope = 'history'),
scoped_dwelling_days AS (
    SELECT scope, edificio_id, v, day, count(*) AS observed_hours,
           sum(discomfort)::BIGINT AS breach_hours
    FROM scoped_hours GROUP BY ALL
),
dwelling_days AS (SELECT * EXCLUDE (scope) FROM scoped_dwelling_days WHERE scope = 'history'),
scoped_discomfort_rows AS (
    SELECT scope, edificio_id, 'KPI_06' AS kpi_id, v, strftime(day, '%Y-%m-%d') AS fecha,
           breach_hours AS v_01, day::TIMESTAMP AS time
    FROM scoped_dwelling_days
),
alarms AS (
    SELECT *, 100 * breach_hours / observed_hours AS discomfort_pct,
           4 * breach_hours > observed_hours AS alarm
    FROM (
        SELECT d.edificio_id, d.v, d.day, sum(w.observed_hours)::BIGINT AS observed_hours,
               sum(w.breach_hours)::BIGINT AS breach_hours
        FROM dwelling_days d JOIN dwelling_days w
          ON w.edificio_id = d.edificio_id AND w.v = d.v AND w.day BETWEEN d.day - 6 AND d.day
        GROUP BY ALL
    )
)"""

# Projects rows with v_01 and v_02 onto the schema of the building KPI table.
STORED_KPI_COLUMNS = """edificio_id, kpi_id, fecha, v_01::FLOAT AS v_01, v_02::FLOAT AS v_02,
       NULL::FLOAT AS v_03, time"""
