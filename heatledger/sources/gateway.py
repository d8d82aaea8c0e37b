"""Parse the raw JSON lines sent by building gateways into typed readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatledger.functions.numbers import finite_or_null_sql
from heatledger.operators.lookups import join_lookup
from heatledger.schemas import BIOMASS, GAS, GATEWAY_MESSAGES, GAUGES, MEASURES

_STRING_MARKER = "~"
_JSON_STRING = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _parse_payload_members(messages: DataFrame) -> DataFrame:
    """Add ``members``: a string map of top-level fields, or null unless the payload is one object.

    Parsed as strings, ``"12"`` and ``12`` are indistinguishable, and Spark's JSON readers ignore
    anything after the first value. So every string, including keys, is prefixed with a marker, and
    the payload is wrapped in an array ending in an unmarked sentinel that it cannot forge. If the
    sentinel is parsed as the second element, the payload was exactly one value.
    """
    marked = F.regexp_replace("payload", _JSON_STRING, f'"{_STRING_MARKER}$1')
    wrapped = F.concat(F.lit("["), marked, F.lit(',{"end":0}]'))
    entries = F.from_json(wrapped, "array<map<string, string>>", _STRICT_JSON_OPTIONS)
    return messages.withColumn("entries", entries).selectExpr(
        *messages.columns,
        "if(get(entries, 1)['end'] = '0', entries[0], NULL) AS members",
    )


def parse_gateway_messages(messages: DataFrame, params: DataFrame) -> DataFrame:
    """Return every message with its validation ``status`` and, if 'ok', its parsed reading.

    Other statuses identify the first failed check: 'malformed' JSON, 'no_entity', 'bad_time' (not
    integer epoch milliseconds between 0 and ``received_at``), 'unknown_building', or 'bad_value'
    (a non-numeric measure). Counter field names come from the building's ``biomass_col`` and
    ``gas_col``.

    Spark's JSON reader rejects nesting about 1,000 deep, numbers of over 1,000 digits and keys of
    over 50,000 characters. Such a message is 'malformed' even if that field would be ignored.
    """
    counter_lookup = params.selectExpr(
        "edificio_id", "biomass_col", "gas_col", "true AS registered"
    )
    key_exprs = {
        **{name: f"'{name}'" for name in ("entity_id", "time_index", *GAUGES.values())},
        BIOMASS: "biomass_col",
        GAS: "gas_col",
    }
    millis = "try_cast(time_index AS bigint)"
    # Detect strings, objects, arrays and booleans by their first character.
    has_non_numeric = " OR ".join(
        f"left({measure}, 1) IN ('{_STRING_MARKER}', '{{', '[', 't', 'f')"
        for measure in MEASURES
    )
    status_expr = f"""
        CASE WHEN members IS NULL THEN 'malformed'
             WHEN (entity_id LIKE '{_STRING_MARKER}_%') IS NOT TRUE THEN 'no_entity'
             WHEN ({millis} BETWEEN 0 AND unix_millis(received_at)) IS NOT TRUE THEN 'bad_time'
             WHEN registered IS NULL THEN 'unknown_building'
             WHEN {has_non_numeric} THEN 'bad_value'
             ELSE 'ok' END"""
    typed_exprs = {
        "entity_id": "substring(entity_id, 2)",
        "time_index": f"timestamp_millis({millis})",
        **{
            measure: finite_or_null_sql(f"try_cast({measure} AS double)")
            for measure in MEASURES
        },
    }
    return (
        join_lookup(messages, counter_lookup, "left")
        .transform(_parse_payload_members)
        .selectExpr(
            "*",
            *(
                f"members['{_STRING_MARKER}' || {key}] AS {alias}"
                for alias, key in key_exprs.items()
            ),
        )
        .selectExpr("*", f"{status_expr} AS status")
        .selectExpr(
            *GATEWAY_MESSAGES.names,
            "status",
            *(
                f"if(status = 'ok', {expr}, NULL) AS {name}"
                for name, expr in typed_exprs.items()
            ),
        )
    )
