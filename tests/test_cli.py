"""The command line."""

import json
import shlex
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from heatledger import cli


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    return lambda command: cli.main(shlex.split(command))


def parse_command(command: str):
    return cli.build_parser().parse_args(shlex.split(command))


def test_options_are_typed_like_the_functions_arguments():
    assert parse_command("query silo_days_left d --as-of 2022-01-31").as_of == date(
        2022, 1, 31
    )
    assert parse_command(
        "query comfort_limit_sensitivity d --widenings -1 3"
    ).widenings == [-1, 3]
    loads = parse_command(
        "query incremental_daily_counters d --cutoffs 2022-01-01T12:00"
    )
    assert loads.cutoffs == [datetime(2022, 1, 1, 12)]
    properties = shlex.quote(json.dumps({"a": "b"}))
    job = parse_command(
        f"job extract_telemetry --url u --table t --target x --properties={properties}"
    )
    assert (job.properties, job.building, job.connections) == ({"a": "b"}, None, 8)


def test_options_can_be_kept_in_a_file(tmp_path):
    (tmp_path / "site").write_text("--telemetry=a folder\n--output=out\n")
    assert (
        parse_command(f"stream track_devices @{tmp_path}/site").telemetry == "a folder"
    )


@pytest.mark.parametrize(
    ("group", "functions"),
    [("job", cli.JOBS), ("stream", cli.STREAMS), ("query", cli.QUERIES.values())],
)
def test_every_command_is_listed_and_explains_itself(capsys, group, functions):
    parser = cli.build_parser()

    def help_of(*command):
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([*command, "--help"])
        return capsys.readouterr().out

    listing = help_of(group)
    for function in functions:
        assert function.__name__ in listing
        assert function.__doc__.split()[0] in help_of(group, function.__name__)


def test_a_missing_location_is_reported_before_spark_starts(capsys):
    with pytest.raises(SystemExit):
        parse_command("stream track_devices --telemetry landing")
    assert "--output" in capsys.readouterr().err


def test_a_query_is_shown_or_saved(run, awkward_data, tmp_path, capsys):
    run(f"query worst_dwellings {awkward_data}")
    assert "discomfort_pct" in capsys.readouterr().out
    run(f"query worst_dwellings {awkward_data} --places 1 --save {tmp_path}/out")
    assert set(pq.read_table(tmp_path / "out")["place"].to_pylist()) == {1}


def test_chosen_indicators_are_published_with_the_standard_profiles(
    run, awkward_data, tmp_path
):
    run(
        f"job publish_portfolio --telemetry {awkward_data}/etbuilding.parquet"
        f" --params {awkward_data}/building_params.parquet --building-target {tmp_path}/edi"
        f" --dwelling-target {tmp_path}/viv --exports {tmp_path}/json"
        " --as-of 2022-09-15 --indicators KPI_20"
    )
    assert sorted(path.name for path in tmp_path.iterdir()) == ["edi", "json"]
    (document,) = (tmp_path / "json" / "007").iterdir()
    assert {row[1] for row in json.loads(document.read_text())["data"]} == {"KPI_20"}
