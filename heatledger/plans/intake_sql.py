"""DuckDB SQL equivalents of the queries in `heatledger.plans.intake`."""

from heatledger.plans.shared_sql import WITH_SHARED
from heatledger.schemas import BUILDING_PARAMS, MEASURES
from heatledger.sources.config_files import SETTING_NAMES

_MEASURES = ", ".join(MEASURES)
_TYPED_MEASURES = ", ".join(
    f"if(status = 'ok', try_cast(measures[{index}] AS DOUBLE), NULL) AS {name}"
    for index, name in enumerate(MEASURES, start=1)
)

_WITH_MESSAGES = f"""{WITH_SHARED},
members AS (
    SELECT message_id, m.edificio_id, received_at, doc, p.edificio_id IS NULL AS is_unknown,
           if(json_type(doc, '/time_index') IN ('BIGINT', 'UBIGINT'),
              try_cast(doc ->> '/time_index' AS BIGINT), NULL) AS millis,
           [json_extract(doc, '/' || biomass_col), json_extract(doc, '/' || gas_col),
            json_extract(doc, '/temperatura_ambiente'), json_extract(doc, '/humedad_relativa'),
            json_extract(doc, '/nivel_co2')] AS measures
    FROM (SELECT *, try_cast(payload AS JSON) AS doc FROM gateway_messages) m
    LEFT JOIN params p ON p.edificio_id = m.edificio_id
),
assessed AS (
    SELECT *, CASE
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
        WHEN json_type(doc, '/entity_id') IS DISTINCT FROM 'VARCHAR'
             OR (doc ->> '/entity_id') = '' THEN 'no_entity'
        WHEN millis IS NULL OR millis < 0 OR millis::HUGEINT * 1000 > epoch_us(received_at)
             THEN 'bad_time'
        WHEN is_unknown THEN 'unknown_building'
        WHEN len([x FOR x IN measures
                  IF json_type(x) IN ('VARCHAR', 'BOOLEAN', 'OBJECT', 'ARRAY')]) > 0
             THEN 'bad_value'
        ELSE 'ok' END AS status
    FROM members
),
messages AS (
    SELECT message_id, edificio_id, status,
           if(status = 'ok', doc ->> '/entity_id', NULL) AS entity_id,
           make_timestamp(if(status = 'ok', millis, NULL) * 1000) AS time_index,
           {_TYPED_MEASURES}, make_timestamp(epoch_us(received_at)) AS received_at
    FROM assessed
)"""

INGEST_GATEWAY_MESSAGES = (
    f"{_WITH_MESSAGES} SELECT * EXCLUDE (received_at) FROM messages"
)

MERGE_GATEWAY_MESSAGES = f"""{_WITH_MESSAGES}
SELECT * FROM (
    SELECT *, NULL::BIGINT AS message_id FROM readings
    UNION ALL
    SELECT edificio_id, entity_id, time_index, {_MEASURES}, received_at, message_id
    FROM messages WHERE status = 'ok'
)
QUALIFY row_number() OVER (
    PARTITION BY edificio_id, entity_id, time_index
    ORDER BY received_at DESC, message_id DESC NULLS LAST,
             {", ".join(f"{name} DESC NULLS LAST" for name in MEASURES)}
) = 1"""

INCREMENTAL_DAILY_COUNTERS = f"""{WITH_SHARED}
SELECT edificio_id, time_index::DATE AS day,
       max(termica_primario_1) - min(termica_primario_1) AS biomass_kwh,
       max(termica_primario_2) - min(termica_primario_2) AS gas_kwh,
       count(*) AS n_rows, min(load_no) AS first_load, max(load_no) AS last_load
FROM (
    SELECT *, CASE WHEN received_at < TIMESTAMP '2022-03-15 12:00:00' THEN 1
                   WHEN received_at < TIMESTAMP '2022-08-15 12:00:00' THEN 2 ELSE 3 END AS load_no
    FROM meter_rows
) GROUP BY ALL"""

_WITH_SETTINGS = r"""
WITH lines AS (
    SELECT config_id, generate_subscripts(parts, 1) AS line_no,
           trim(unnest(parts), ' ' || chr(9)) AS line
    FROM (SELECT config_id, regexp_split_to_array(body, '\r?\n') AS parts FROM config_files)
),
entries AS (
    SELECT *, last_value(header IGNORE NULLS)
              OVER (PARTITION BY config_id ORDER BY line_no) AS section
    FROM (
        SELECT *, nullif(regexp_extract(line, '(?s)^\[(.+)\]$', 1), '') AS header,
               lower(trim(regexp_extract(line, '^([^=:]*)[=:]', 1), ' ' || chr(9))) AS setting,
               trim(regexp_extract(line, '(?s)[=:](.*)', 1), ' ' || chr(9)) AS setting_value
        FROM lines WHERE NOT regexp_matches(line, '^([#;]|$)')
    )
),
valid_entries AS (
    SELECT * FROM entries WHERE config_id NOT IN (
        SELECT config_id FROM entries WHERE header IS NULL AND (setting = '' OR section IS NULL)
        UNION
        SELECT config_id FROM entries WHERE header IS NOT NULL
        GROUP BY config_id, header HAVING count(*) > 1
        UNION
        SELECT config_id FROM entries WHERE header IS NULL
        GROUP BY config_id, section, setting HAVING count(*) > 1
    )
),
own AS (SELECT config_id, section, setting, setting_value FROM valid_entries WHERE header IS NULL),
settings AS (
    SELECT *, false AS inherited FROM own
    UNION ALL
    SELECT * FROM (
        SELECT config_id, h.header AS section, d.setting, d.setting_value, true
        FROM own d JOIN valid_entries h USING (config_id)
        WHERE d.section = 'DEFAULT' AND h.header <> 'DEFAULT'
    ) ANTI JOIN own USING (config_id, section, setting)
)"""

READ_CONFIG_FILES = f"{_WITH_SETTINGS} SELECT * FROM settings"


def _with_latest_configs(*columns: str) -> str:
    patterns = {
        "double": r"\d+(\.\d+)?",
        "int": r"\d+",
        "date": r"\d{4}-\d\d-\d\d",
        "string": ".+",
    }
    pivot_exprs, cast_exprs, predicates = [], [], []
    for name in ("edificio_id", *columns):
        data_type = BUILDING_PARAMS[name].dataType.simpleString()
        setting_filter = f"(section, setting) = {SETTING_NAMES[name]}"
        pivot_exprs.append(f"max(setting_value) FILTER ({setting_filter}) AS {name}")
        cast_exprs.append(f"try_cast(t.{name} AS {data_type}) AS {name}")
        predicates.append(
            f"(t.{name} IS NULL OR regexp_full_match(t.{name}, '{patterns[data_type]}')"
            f" AND try_cast(t.{name} AS {data_type}) IS NOT NULL)"
        )
    return f"""{_WITH_SETTINGS},
winners AS (
    SELECT config_id, {", ".join(cast_exprs)}
    FROM (SELECT config_id, {", ".join(pivot_exprs)} FROM settings GROUP BY config_id) t
    JOIN config_files USING (config_id)
    WHERE t.edificio_id IS NOT NULL AND {" AND ".join(predicates)}
    QUALIFY row_number() OVER (PARTITION BY t.edificio_id
                               ORDER BY saved_at DESC, config_id DESC) = 1
)"""


_UPDATED_COLUMNS = (
    "area_m2",
    "baseline_kwh_m2",
    "refill_date",
    "silo_capacity_kg",
    "fuel_kwh_per_kg",
    "price_eur_kwh",
)

UPSERT_BUILDING_PARAMS = f"""{_with_latest_configs(*_UPDATED_COLUMNS)}
SELECT coalesce(w.edificio_id, p.edificio_id) AS edificio_id,
       CASE WHEN p.edificio_id IS NULL THEN 'inserted'
            WHEN w.edificio_id IS NULL THEN 'kept' ELSE 'updated' END AS outcome,
       config_id, {", ".join(f"coalesce(w.{name}, p.{name}) AS {name}" for name in _UPDATED_COLUMNS)}
FROM building_params p FULL JOIN winners w ON w.edificio_id = p.edificio_id"""

IMPORT_BUILDING_PARAMS = f"""{_with_latest_configs(*list(SETTING_NAMES)[1:])}
SELECT * EXCLUDE (config_id), 0.67::DOUBLE AS gas_scale, 0.182::DOUBLE AS gas_kg_per_kwh,
       0.202::DOUBLE AS baseline_kg_per_kwh
FROM winners"""
