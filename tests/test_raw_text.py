"""Tests for gateway message and config file parsing. All valid and invalid inputs are synthetic."""

from datetime import date, datetime

import pytest

from heatledger.jobs.settings import (
    collect_config_files,
    import_params,
    load_settings,
    update_params,
)
from heatledger.schemas import BUILDING_PARAMS, CONFIG_FILES, GATEWAY_MESSAGES
from heatledger.sources.gateway import parse_gateway_messages
from heatledger.sources.tables import VersionedTable
from tests.support import (
    assert_rows,
    building,
    frame,
    collect_rows,
    make_params_df,
    utc,
    write_table,
)

PAYLOAD_PREFIX = '{"entity_id":"e","time_index":1000'

EXPECTED_STATUS_BY_PAYLOAD = {
    PAYLOAD_PREFIX + "}": "ok",
    f" \n{PAYLOAD_PREFIX}}}\t": "ok",
    PAYLOAD_PREFIX + ',"nivel_co2":null,"NIVEL_CO2":"x","x":{"nivel_co2":"x"}}': "ok",
    PAYLOAD_PREFIX + ',"nivel_co2":1,"nivel_co2":2,"x":{"y":1,"y":2}}': "ok",
    PAYLOAD_PREFIX + ',"note":"' + '\\"' * 20_000 + '"}': "ok",
    '{"entity_id":"\\n","time_index":0}': "ok",
    '{"entity_\\u0069d":"e","time_index":1640995200000}': "ok",
    None: "malformed",
    "": "malformed",
    "null": "malformed",
    "12": "malformed",
    '"text"': "malformed",
    PAYLOAD_PREFIX: "malformed",
    PAYLOAD_PREFIX + ',"note":"cut': "malformed",
    PAYLOAD_PREFIX + ',"list":[1': "malformed",
    f"[{PAYLOAD_PREFIX}}}]": "malformed",
    PAYLOAD_PREFIX + "} x": "malformed",
    PAYLOAD_PREFIX + "}}": "malformed",
    PAYLOAD_PREFIX + "},{}": "malformed",
    PAYLOAD_PREFIX + '},{"end":0}]': "malformed",
    PAYLOAD_PREFIX + ",}": "malformed",
    PAYLOAD_PREFIX + ',"nivel_co2":NaN}': "malformed",
    PAYLOAD_PREFIX + ',"nivel_co2":01}': "malformed",
    PAYLOAD_PREFIX.replace('"', "'") + "}": "malformed",
    "{}": "no_entity",
    '{"entity_id":""}': "no_entity",
    '{"entity_id":7}': "no_entity",
    '{"entity_id":["e"]}': "no_entity",
    '{"entity_id":"e"}': "bad_time",
    PAYLOAD_PREFIX + ".0}": "bad_time",
    PAYLOAD_PREFIX + "e3}": "bad_time",
    PAYLOAD_PREFIX + "0" * 30 + "}": "bad_time",
    '{"entity_id":"e","time_index":"1000"}': "bad_time",
    '{"entity_id":"e","time_index":-1}': "bad_time",
    '{"entity_id":"e","time_index":true}': "bad_time",
    '{"entity_id":"e","time_index":1640995200001}': "bad_time",
    PAYLOAD_PREFIX + ',"nivel_co2":"800"}': "bad_value",
    PAYLOAD_PREFIX + ',"nivel_co2":""}': "bad_value",
    PAYLOAD_PREFIX + ',"termica_primario_1":false}': "bad_value",
    PAYLOAD_PREFIX + ',"humedad_relativa":{}}': "bad_value",
}


def parse_payloads(spark, payloads, params):
    rows = [(i, "b0", utc("2022-01-01"), payload) for i, payload in enumerate(payloads)]
    return parse_gateway_messages(frame(spark, rows, GATEWAY_MESSAGES), params)


def test_message_status_reports_first_validation_error(spark):
    parsed_df = parse_payloads(spark, EXPECTED_STATUS_BY_PAYLOAD, make_params_df(spark))
    assert (
        dict(collect_rows(parsed_df.select("payload", "status")))
        == EXPECTED_STATUS_BY_PAYLOAD
    )


def test_parser_uses_building_counter_mapping_and_preserves_strings(spark):
    payload = (
        r'{"entity_id":"~ á\"\\ ","time_index":1001,"a.b":16777217,"nivel_co2":-8e2}'
    )
    parsed_df = parse_payloads(
        spark,
        [payload],
        make_params_df(spark, building(biomass_col=None, gas_col="a.b")),
    )
    assert collect_rows(parsed_df.drop(*GATEWAY_MESSAGES.names)) == [
        (
            "ok",
            '~ á"\\ ',
            datetime(1970, 1, 1, 0, 0, 1, 1000),
            None,
            16777217,
            None,
            None,
            -800,
        )
    ]


def write_config_table(path, *bodies):
    rows = [
        (config_id, utc("2022-01-01"), body) for config_id, body in enumerate(bodies)
    ]
    return write_table(path, rows, CONFIG_FILES)


def read_quarantine_reasons(spark, quarantine):
    return VersionedTable(spark, quarantine).read().select("config_id", "reason")


def test_load_settings_parses_entries_inherits_defaults_and_quarantines_malformed_files(
    spark, tmp_path
):
    configs = write_config_table(
        tmp_path / "configs",
        "# note\r\n[a]\r\n\tKey : x=y # z \r\nshared =\r\n[default]\n[DEFAULT]\n; note\nSHARED=1",
        "[a]\n\nstray\n[a]",
        "[a]\n[a]",
        "[a]\nk=1\nK:2",
        "k=1",
        "[a]\n = 1",
    )
    quarantine = str(tmp_path / "quarantine")
    assert_rows(
        load_settings(spark, configs=configs, quarantine=quarantine),
        [
            (0, "a", "key", "x=y # z", False),
            (0, "a", "shared", "", False),
            (0, "default", "shared", "1", True),
            (0, "DEFAULT", "shared", "1", False),
        ],
    )
    assert_rows(
        read_quarantine_reasons(spark, quarantine),
        [
            (1, "line 3: no delimiter"),
            (2, "line 2: repeated section"),
            (3, "line 3: repeated setting"),
            (4, "line 1: setting before any section"),
            (5, "line 2: no name"),
        ],
    )


def test_update_params_changes_only_specified_settings_and_is_idempotent_in_place(
    spark, tmp_path
):
    configs = write_config_table(
        tmp_path / "configs",
        "[DEFAULT]\nedificio = b0\n[kpi_19]\ncoste_energia = 9",
        "[DEFAULT]\nedificio = b0\n[edificio]\nsuperficie = 10.5",
        "[DEFAULT]\nedificio = b0\n[edificio]\nsuperficie = 10,5",
        "[DEFAULT]\nedificio = b0\n[kpi_03]\nfecha_recarga = 2022-02-29",
        "",
    )
    params = write_table(tmp_path / "params", [building()], BUILDING_PARAMS)
    target = str(tmp_path / "target")
    quarantine = str(tmp_path / "quarantine")
    for source in (params, target):
        update_params(
            spark, configs=configs, params=source, target=target, quarantine=quarantine
        )
        stored_df = VersionedTable(spark, target).read()
        assert_rows(
            stored_df, collect_rows(make_params_df(spark, building(area_m2=10.5)))
        )
        assert_rows(
            read_quarantine_reasons(spark, quarantine),
            [(2, "bad superficie"), (3, "bad fecha_recarga"), (4, "no building")],
        )


def test_imports_params_table_from_config_directory(spark, tmp_path):
    site_dir = tmp_path / "sites" / "north"
    site_dir.mkdir(parents=True)
    (site_dir / "notes.txt").write_text("[DEFAULT]\nedificio = ignored")
    (site_dir / "site.cfg").write_bytes(
        "# revisión\n[DEFAULT]\nedificio = 001\n[kpi_03]\nfecha_recarga = 2022-04-06\n"
        "[kpi_06]\nDOY_verano = 80".encode("latin-1")
    )
    configs, target, quarantine = (str(tmp_path / name) for name in ("c", "t", "q"))
    collect_config_files(spark, folder=str(tmp_path / "sites"), target=configs)
    (row,) = import_params(
        spark, configs=configs, target=target, quarantine=quarantine
    ).collect()
    assert (row.edificio_id, row.refill_date, row.summer_after_doy) == (
        "001",
        date(2022, 4, 6),
        80,
    )
    assert (row.area_m2, row.gas_scale) == (None, pytest.approx(0.67))
