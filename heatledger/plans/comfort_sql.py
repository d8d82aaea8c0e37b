"""DuckDB reference SQL for the queries in `heatledger.plans.comfort`."""

from heatledger.plans.shared_sql import WITH_SHARED

_MONTH = "date_trunc('month', day)::DATE AS month_start"

KPI_DISCOMFORT_HOURS = f"""{WITH_SHARED}
SELECT * EXCLUDE (scope) FROM scoped_discomfort_rows WHERE scope = 'week'"""

HOURLY_GAUGE_MEANS = f"""{WITH_SHARED}
SELECT edificio_id, entity_id, v, hour_start, count(*) AS n_rows,
       avg(temperatura_ambiente) AS mean_temp, avg(humedad_relativa) AS mean_rh,
       avg(nivel_co2) AS mean_co2
FROM sensor_rows GROUP BY ALL"""

HOURLY_DISCOMFORT_FLAGS = f"""{WITH_SHARED}
SELECT edificio_id, entity_id, v, hour_start, season, discomfort FROM hours"""

DISCOMFORT_HOURS_LOCAL_DAYS = f"""{WITH_SHARED}
SELECT edificio_id, v, day AS local_day, observed_hours, breach_hours
FROM scoped_dwelling_days WHERE scope = 'local'"""

DISCOMFORT_ALARM_7D = f"{WITH_SHARED} SELECT * FROM alarms"

DISCOMFORT_CAUSES = f"""{WITH_SHARED}
SELECT edificio_id, v, {_MONTH}, cause, count(*) AS n_hours, sum(excess) AS total_excess,
       max(excess) AS worst_excess
FROM (
    SELECT *, unnest(['cold', 'hot', 'dry', 'humid', 'co2']) AS cause,
           unnest([temp_min - mean_temp, mean_temp - temp_max, rh_min - mean_rh, mean_rh - rh_max,
                   mean_co2 - co2_max]) AS excess
    FROM hours
) WHERE excess > 0 GROUP BY ALL"""

DISCOMFORT_EPISODES = f"""{WITH_SHARED}
SELECT edificio_id, v, min(hour_start) AS start_time, max(hour_start) + INTERVAL 1 HOUR AS end_time,
       count(DISTINCT hour_start) AS n_hours
FROM (
    SELECT *, hour_start - to_hours(dense_rank() OVER (PARTITION BY edificio_id, v
                                                       ORDER BY hour_start)) AS run
    FROM hours WHERE discomfort = 1
) GROUP BY edificio_id, v, run"""

WORST_DWELLINGS = f"""{WITH_SHARED}
SELECT edificio_id, month_start,
       row_number() OVER (PARTITION BY edificio_id, month_start
                          ORDER BY discomfort_pct DESC, breach_hours DESC, v)::INT AS place,
       v, observed_hours, breach_hours, discomfort_pct
FROM (
    SELECT edificio_id, v, {_MONTH}, count(*) AS observed_hours,
           sum(discomfort)::BIGINT AS breach_hours,
           100 * sum(discomfort) / count(*) AS discomfort_pct
    FROM hours GROUP BY ALL
) WHERE breach_hours > 0 QUALIFY place <= 3"""

BUILDING_WIDE_DISCOMFORT = f"""{WITH_SHARED}
SELECT edificio_id, day, count(*)::INT AS comparable_hours,
       (count(*) FILTER (uncomfortable > reporting / 2))::INT AS majority_hours,
       max(uncomfortable) AS peak_dwellings
FROM (
    SELECT edificio_id, day, hour_start, count(DISTINCT v) AS reporting,
           count(DISTINCT v) FILTER (discomfort = 1) AS uncomfortable
    FROM hours GROUP BY ALL
) WHERE reporting > 1 GROUP BY ALL"""

COMFORT_LIMIT_SENSITIVITY = f"""{WITH_SHARED}
SELECT edificio_id, season, w AS widening, count(*) AS observed_hours,
       count(*) FILTER (mean_temp < temp_min - 0.5 * w OR mean_temp > temp_max + 0.5 * w
                        OR mean_rh < rh_min - 2.5 * w OR mean_rh > rh_max + 2.5 * w
                        OR mean_co2 > co2_max + 100 * w) AS breach_hours
FROM (SELECT *, unnest([-2, -1, 0, 1, 2]) AS w FROM hours) GROUP BY edificio_id, season, w"""

SAVINGS_VERSUS_COLD_HOURS = f"""{WITH_SHARED}
SELECT edificio_id, month_start, saving_pct, measured_hours, cold_hours, cold_dwellings,
       100 * cold_hours / nullif(measured_hours, 0) AS cold_pct
FROM (
    SELECT edificio_id, {_MONTH}, count(mean_temp) AS measured_hours,
           count(*) FILTER (mean_temp < temp_min) AS cold_hours,
           count(DISTINCT v) FILTER (mean_temp < temp_min) AS cold_dwellings
    FROM hours GROUP BY ALL
) JOIN ledger USING (edificio_id, month_start)"""

DWELLING_PEER_DEVIATION = f"""{WITH_SHARED}
SELECT *, median(dwelling_temp) OVER w AS building_temp, count(*) OVER w AS n_dwellings,
       dwelling_temp - median(dwelling_temp) OVER w AS deviation
FROM (
    SELECT edificio_id, v, time_index::DATE AS day, median(temperatura_ambiente) AS dwelling_temp
    FROM sensor_rows WHERE temperatura_ambiente IS NOT NULL GROUP BY ALL
) WINDOW w AS (PARTITION BY edificio_id, day)"""
