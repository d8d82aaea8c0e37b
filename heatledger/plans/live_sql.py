"""DuckDB SQL for the final results of the streaming queries in `heatledger.plans.live`."""

from heatledger.plans.shared_sql import STORED_KPI_COLUMNS, WITH_SHARED
from heatledger.schemas import MEASURES

_LAST_VALUES = ", ".join(
    f"first({name} ORDER BY time_index DESC, received_at DESC, {name} DESC)"
    f" FILTER ({name} IS NOT NULL) AS {name}"
    for name in MEASURES
)

STREAM_TELEMETRY_ARCHIVE = f"""{WITH_SHARED}
SELECT DISTINCT * EXCLUDE (received_at), date_trunc('month', time_index)::DATE AS month_start
FROM readings"""

STREAM_DEVICE_STATUS = f"""{WITH_SHARED}
SELECT edificio_id, entity_id, min(time_index) AS first_time, max(time_index) AS last_time,
       count(*) AS n_rows, {_LAST_VALUES},
       max(time_index) + INTERVAL 24 HOUR < (SELECT max(received_at) FROM readings) AS silent
FROM readings GROUP BY edificio_id, entity_id"""

STREAM_SILO_AUTONOMY = f"""{WITH_SHARED}
SELECT edificio_id, day, remaining_kwh, remaining_pct FROM silo_days"""

STREAM_MONTHLY_SAVINGS = f"""{WITH_SHARED}
SELECT {STORED_KPI_COLUMNS} FROM scoped_monthly_rows WHERE scope = 'history'"""

STREAM_HOURLY_GAUGE_MEANS = f"""{WITH_SHARED}
SELECT edificio_id, entity_id, v, hour_start, count(*) AS n_rows,
       avg(temperatura_ambiente) AS mean_temp, avg(humedad_relativa) AS mean_rh,
       avg(nivel_co2) AS mean_co2
FROM sensor_rows WHERE received_at <= time_index + INTERVAL 24 HOUR GROUP BY ALL"""

STREAM_DISCOMFORT_HOURS = f"""{WITH_SHARED}
SELECT * EXCLUDE (scope) FROM scoped_discomfort_rows WHERE scope = 'history'"""

STREAM_DISCOMFORT_ALARMS = f"""{WITH_SHARED}
SELECT edificio_id, v, day, if(alarm, 'raised', 'cleared') AS event, discomfort_pct
FROM alarms
QUALIFY alarm <> coalesce(lag(alarm) OVER (PARTITION BY edificio_id, v ORDER BY day), false)"""

STREAM_COLD_WITHOUT_HEAT = f"""{WITH_SHARED}
SELECT edificio_id, v, day, count(*) AS cold_hours, min(mean_temp) AS lowest_temp
FROM hours SEMI JOIN (
    SELECT edificio_id, day FROM (
        SELECT edificio_id, counter, time_index::DATE AS day FROM counter_values
        GROUP BY 1, 2, 3 HAVING count(DISTINCT time_index) > 1 AND count(DISTINCT kwh) = 1
    ) GROUP BY 1, 2 HAVING count(*) = 2
) USING (edificio_id, day)
WHERE mean_temp < temp_min_winter GROUP BY ALL"""
