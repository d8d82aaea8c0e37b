"""CLI for ``heatledger job NAME ...``, ``stream NAME ...`` and ``query NAME DATA_DIR``.

Command options are generated from keyword-only parameters, and help text from docstrings.
"""

import argparse
import collections.abc
import inspect
import json
import logging
import types
import typing
from collections.abc import Callable, Sequence
from datetime import date, datetime

from heatledger.jobs import (
    database,
    housekeeping,
    indicators,
    on_request,
    result_tables,
    settings,
    telemetry,
)
from heatledger.plans.catalogue import QUERIES
from heatledger.session import build_session
from heatledger.streaming import devices, gateway, meters, rooms

JOBS = (
    indicators.publish_portfolio,
    indicators.publish_silo_autonomy,
    indicators.publish_discomfort_hours,
    indicators.publish_energy_savings,
    indicators.publish_co2_reduction,
    indicators.append_energy_month,
    on_request.recompute_building_requests,
    on_request.recompute_dwelling_requests,
    result_tables.copy_results,
    result_tables.export_documents,
    result_tables.repair_results,
    database.extract_telemetry,
    database.refresh_telemetry,
    database.publish_to_database,
    database.publish_without_transactions,
    telemetry.ingest_messages,
    telemetry.merge_messages,
    telemetry.split_telemetry,
    telemetry.update_daily_counters,
    settings.collect_config_files,
    settings.load_settings,
    settings.import_params,
    settings.update_params,
    settings.publish_from_settings,
    housekeeping.compact_table,
    housekeeping.snapshot_table,
)

STREAMS = (
    devices.archive_telemetry,
    devices.track_devices,
    gateway.track_indicators,
    meters.track_silo_stock,
    meters.track_monthly_savings,
    rooms.track_hourly_means,
    rooms.track_discomfort_hours,
    rooms.track_discomfort_alarms,
    rooms.track_cold_without_heat,
)

_FROM_TEXT = {date: date.fromisoformat, datetime: datetime.fromisoformat}


def _get_argument_options(parameter: inspect.Parameter) -> dict[str, object]:
    """Derive `argparse` argument options from a parameter's type annotation and default."""
    arg_type = parameter.annotation
    if isinstance(arg_type, types.UnionType):
        arg_type = typing.get_args(arg_type)[0]
    if arg_type is bool:
        return {"action": "store_true"}
    if parameter.default is parameter.empty:
        options = {"required": True}
    else:
        options = {"default": parameter.default, "help": "default: %(default)s"}
    if typing.get_origin(arg_type) is collections.abc.Mapping:
        return options | {"type": json.loads, "metavar": "JSON"}
    if typing.get_origin(arg_type) is collections.abc.Sequence:
        options["nargs"], arg_type = "+", typing.get_args(arg_type)[0]
    return options | {"type": _FROM_TEXT.get(arg_type, arg_type)}


def _add_commands(
    group: argparse.ArgumentParser, functions: Sequence[Callable]
) -> list[argparse.ArgumentParser]:
    commands = group.add_subparsers(required=True, metavar="NAME")
    for function in functions:
        description = inspect.getdoc(function).replace("`", "")
        summary = description.splitlines()[0]
        command = commands.add_parser(
            function.__name__, help=summary, description=description
        )
        command.set_defaults(function=function)
        for name, parameter in inspect.signature(function).parameters.items():
            if parameter.kind is parameter.KEYWORD_ONLY:
                command.add_argument(
                    f"--{name.replace('_', '-')}", **_get_argument_options(parameter)
                )
        command.add_argument(
            "--save", metavar="FOLDER", help="write the result as Parquet"
        )
        command.add_argument(
            "--show", metavar="ROWS", type=int, help="print the first result rows"
        )
    return list(commands.choices.values())


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all commands."""
    parser = argparse.ArgumentParser(
        prog="heatledger",
        description="Energy, fuel and comfort indicators for buildings.",
        epilog="@FILE stands for the arguments in a file, one per line. Keep passwords there.",
        fromfile_prefix_chars="@",
    )
    groups = parser.add_subparsers(required=True)
    _add_commands(
        groups.add_parser("job", help="run a batch job on given locations"), JOBS
    )
    _add_commands(
        groups.add_parser("stream", help="keep a table current from new files"), STREAMS
    )
    query_parser = groups.add_parser(
        "query", help="run a ready-made query on a data folder"
    )
    for command in _add_commands(query_parser, list(QUERIES.values())):
        command.add_argument(
            "data_dir", help="folder with each input table as <name>.parquet"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. Queries print their first rows by default unless the result is saved."""
    options = vars(build_parser().parse_args(argv))
    function, save_path, show_rows = (
        options.pop(name) for name in ("function", "save", "show")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("heatledger").setLevel(logging.INFO)

    result = function(build_session(f"heatledger {function.__name__}"), **options)
    if result is None:
        return
    if save_path:
        result.write.parquet(save_path)
    if show_rows or ("data_dir" in options and not save_path):
        result.show(show_rows or 20, truncate=False)
