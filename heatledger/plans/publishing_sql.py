"""DuckDB SQL equivalents of the queries in `heatledger.plans.publishing`."""

from heatledger.plans.shared_sql import STORED_KPI_COLUMNS, WITH_SHARED

_SILO_ROWS = f"SELECT {STORED_KPI_COLUMNS} FROM (SELECT *, NULL AS v_02 FROM silo_rows)"
_WEEK_ROWS = "SELECT * EXCLUDE (scope) FROM scoped_discomfort_rows WHERE scope = 'week'"
_IN_PORTFOLIO = "edificio_id IN (SELECT edificio_id FROM params)"

SILO_AUTONOMY_JOB = f"{WITH_SHARED} {_SILO_ROWS}"

DISCOMFORT_HOURS_JOB = f"{WITH_SHARED} {_WEEK_ROWS}"

ENERGY_SAVINGS_JOB = f"{WITH_SHARED} SELECT {STORED_KPI_COLUMNS} FROM monthly_rows WHERE kpi_id = 'KPI_19'"

CO2_REDUCTION_JOB = f"{WITH_SHARED} SELECT {STORED_KPI_COLUMNS} FROM monthly_rows WHERE kpi_id = 'KPI_20'"

PORTFOLIO_KPI_RUN = f"""{WITH_SHARED}
SELECT 'kpi_edi' AS target, edificio_id, kpi_id, NULL::VARCHAR AS v, fecha,
       v_01::DOUBLE AS v_01, v_02::DOUBLE AS v_02, v_03::DOUBLE AS v_03, time
FROM (
    SELECT * FROM stored_edi
    WHERE NOT (kpi_id IN ('KPI_03', 'KPI_19', 'KPI_20') AND {_IN_PORTFOLIO})
    UNION ALL {_SILO_ROWS}
    UNION ALL SELECT {STORED_KPI_COLUMNS} FROM monthly_rows
)
UNION ALL
SELECT 'kpi_viv', edificio_id, kpi_id, v, fecha, v_01::DOUBLE, NULL, NULL, time
FROM (
    SELECT * FROM stored_viv WHERE NOT (kpi_id = 'KPI_06' AND {_IN_PORTFOLIO})
    UNION ALL {_WEEK_ROWS}
)"""

REPLACE_REQUESTED_BUILDING_KPI = f"""{WITH_SHARED}
SELECT * FROM stored_edi
ANTI JOIN (SELECT * FROM requested WHERE kpi_id IN ('KPI_03', 'KPI_19', 'KPI_20'))
USING (edificio_id, kpi_id)
UNION ALL {_SILO_ROWS} SEMI JOIN requested USING (edificio_id, kpi_id)
UNION ALL SELECT {STORED_KPI_COLUMNS} FROM scoped_monthly_rows WHERE scope = 'requested ' || kpi_id"""

REPLACE_REQUESTED_DWELLING_KPI = f"""{WITH_SHARED}
SELECT * FROM stored_viv
ANTI JOIN (SELECT * FROM requested WHERE kpi_id = 'KPI_06') USING (edificio_id, kpi_id)
UNION ALL SELECT * EXCLUDE (scope) FROM scoped_discomfort_rows WHERE scope = 'requested'"""

APPEND_CLOSED_MONTH = f"""{WITH_SHARED}
SELECT * FROM stored_edi
UNION ALL
SELECT {STORED_KPI_COLUMNS} FROM scoped_monthly_rows
WHERE scope = 'history' AND kpi_id = 'KPI_19' AND fecha = '2022-08'"""

EXPORT_KPI_JSON = """
SELECT edificio_id, kpi_id,
       row_number() OVER (PARTITION BY edificio_id, kpi_id
                          ORDER BY fecha, v_01 NULLS FIRST, v_02 NULLS FIRST)::INT AS row_no,
       'edificio_id,kpi_id,fecha,v_01' || if(kpi_id = 'KPI_20', ',v_02', '') AS header,
       fecha, v_01, v_02
FROM (
    SELECT edificio_id, kpi_id, fecha,
           CASE WHEN isfinite(v_01) THEN round(v_01::DOUBLE, 10) END AS v_01,
           CASE WHEN isfinite(v_02) AND kpi_id = 'KPI_20' THEN round(v_02::DOUBLE, 10) END AS v_02
    FROM kpi_edi WHERE kpi_id IN ('KPI_19', 'KPI_20')
)"""

REPAIR_KPI_DUPLICATES = """
SELECT target, edificio_id, kpi_id, sum(n)::BIGINT AS rows_before,
       count(*) FILTER (variants = 1) AS rows_after,
       sum(if(variants > 1, n, 0))::BIGINT AS rows_quarantined,
       bool_or(variants > 1) AS needs_rerun
FROM (
    SELECT 'kpi_edi' AS target, edificio_id, kpi_id, sum(n) AS n, count(*) AS variants
    FROM (SELECT *, count(*) AS n FROM kpi_edi GROUP BY ALL) GROUP BY edificio_id, kpi_id, time
    UNION ALL
    SELECT 'kpi_viv', edificio_id, kpi_id, sum(n), count(*)
    FROM (SELECT *, count(*) AS n FROM kpi_viv GROUP BY ALL) GROUP BY edificio_id, kpi_id, v, time
) GROUP BY ALL"""

KPI_FRESHNESS_AUDIT = f"""{WITH_SHARED},
reach AS (
    SELECT edificio_id, kpi_id,
           (SELECT max(time) FROM stored_edi s
            WHERE s.edificio_id = p.edificio_id AND s.kpi_id = p.kpi_id) AS stored_until,
           (SELECT max(time_index) FROM meter_rows m
            WHERE m.edificio_id = p.edificio_id) AS input_until
    FROM (SELECT edificio_id, unnest(['KPI_03', 'KPI_19', 'KPI_20']) AS kpi_id FROM params) p
    UNION ALL
    SELECT edificio_id, 'KPI_06',
           (SELECT max(time) FROM stored_viv s
            WHERE s.edificio_id = p.edificio_id AND s.kpi_id = 'KPI_06'),
           (SELECT max(time_index) FROM sensor_rows m WHERE m.edificio_id = p.edificio_id)
    FROM params p
)
SELECT *, CASE WHEN input_until IS NULL THEN 'no_input'
               WHEN stored_until IS NULL THEN 'missing'
               WHEN stored_until < if(kpi_id IN ('KPI_03', 'KPI_06'),
                                      date_trunc('day', input_until) - INTERVAL 1 DAY,
                                      date_trunc('month', input_until) - INTERVAL 1 MONTH)
               THEN 'stale' ELSE 'current' END AS status
FROM reach"""

KPI_RESTATEMENT_DIFF = f"""{WITH_SHARED}
SELECT edificio_id, kpi_id, time, coalesce(n, 0) AS n_stored, stored_pct, v_01 AS fresh_pct,
       CASE WHEN n IS NULL THEN 'added'
            WHEN fecha IS NULL THEN 'removed'
            WHEN stored_pct IS NULL AND v_01 IS NULL OR abs(stored_pct - v_01) <= 0.01 THEN 'same'
            ELSE 'changed' END AS effect
FROM (
    SELECT edificio_id, kpi_id, time, count(*) AS n,
           max(v_01::DOUBLE) FILTER (isfinite(v_01)) AS stored_pct
    FROM stored_edi WHERE kpi_id IN ('KPI_19', 'KPI_20') AND {_IN_PORTFOLIO} GROUP BY ALL
) FULL JOIN monthly_rows USING (edificio_id, kpi_id, time)"""

BUILDING_SCORECARD = f"""{WITH_SHARED}
SELECT edificio_id, silo_day, silo_pct, coalesce(n, 0) AS n_dwellings,
       coalesce(alarmed, 0) AS dwellings_in_alarm,
       saving_pct, saving_eur, reduction_pct, avoided_tonnes
FROM params
LEFT JOIN (
    SELECT edificio_id, day AS silo_day, remaining_pct AS silo_pct FROM silo_days
    WHERE remaining_pct IS NOT NULL QUALIFY day = max(day) OVER (PARTITION BY edificio_id)
) USING (edificio_id)
LEFT JOIN (
    SELECT edificio_id, count(*) AS n, count(*) FILTER (alarm) AS alarmed
    FROM (SELECT * FROM alarms QUALIFY day = max(day) OVER (PARTITION BY edificio_id, v))
    GROUP BY ALL
) USING (edificio_id)
LEFT JOIN annual USING (edificio_id)"""
