"""Command-line interface: ``python -m gaugeline <job> --input ... --output ...``.

A job's first parameter determines its input type, and its keyword-only parameters become CLI options.
"""

import argparse
import inspect
import json
import types
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from gaugeline.jobs import (
    aggregates,
    alerts,
    changes,
    joins,
    lines,
    loads,
    ordered_sql,
    replays,
    routing,
    topics,
    training,
    user_sql,
    windows,
)
from gaugeline.plans.catalog import QUERIES
from gaugeline.session import build_session
from gaugeline.sources.feeds import DeliveryFeed, Feed, TableFeed, TextFeed, Until
from gaugeline.sources.topics import StartPosition, create_topic_feed
from gaugeline.storage.locations import Location
from gaugeline.storage.tables import find_superseded_versions

JOBS = [
    lines.filter_sensor,
    lines.filter_and_count,
    lines.export_sensor,
    lines.event_time_windows,
    lines.hash_ids,
    lines.split_ids,
    lines.running_average,
    lines.running_top_two,
    topics.filter_topic,
    topics.relay_topic,
    topics.store_topic,
    topics.decode_topic,
    topics.publish_readings,
    topics.summarise_topic,
    topics.archive_topic,
    joins.compare_feeds,
    loads.load_lines,
    loads.load_files,
    loads.merge_files,
    loads.append_deliveries,
    loads.export_readings,
    windows.count_windows,
    windows.count_by_wall_clock,
    windows.top_two_per_window,
    windows.estimate_active_sensors,
    windows.moving_averages,
    windows.split_late_readings,
    windows.watch_watermark,
    windows.correct_window_counts,
    windows.maintain_rollups,
    replays.publish_window_counts,
    replays.replay_late_readings,
    routing.fan_out,
    routing.stamp_processing_time,
    routing.keep_latest,
    routing.drop_resent,
    routing.offer_to_sinks,
    aggregates.count_per_sensor,
    aggregates.log_count_changes,
    aggregates.count_distribution,
    aggregates.continue_average,
    aggregates.log_top_two_changes,
    aggregates.log_leaderboard,
    aggregates.find_busiest_sensors,
    aggregates.smooth_temperatures,
    aggregates.hottest_readings,
    changes.backfill_count_changelog,
    changes.backfill_average_changelog,
    changes.backfill_top_two_changelog,
    changes.fold_log,
    changes.validate_log,
    changes.apply_log,
    changes.average_with_withdrawals,
    changes.top_two_with_withdrawals,
    alerts.alert_on_jumps,
    alerts.alert_on_silence,
    alerts.alert_outside_limits,
    alerts.forecast_readings,
    alerts.score_readings,
    training.learn_limits,
    training.learn_daily_cycles,
    training.train_forecast,
    user_sql.run_query,
    user_sql.run_window_query,
    user_sql.insert_query,
    ordered_sql.run_row_window_query,
    ordered_sql.run_accumulator_query,
]


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    spark = build_session(args.master)
    if args.command == "query":
        _run_query(spark, args)
    elif args.command == "list-superseded":
        for version in find_superseded_versions(Location(spark, args.output)):
            print(version.path)
    else:
        _run_job(spark, args)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="gaugeline", description="Batch and streaming jobs on sensor readings."
    )
    parser.add_argument(
        "--master",
        help="Spark master, such as local[8]; by default that of spark-submit",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    query_parser = subparsers.add_parser(
        "query", help="Run a ready-made query on a folder of sensor tables."
    )
    query_parser.add_argument(
        "name", choices=sorted(QUERIES), metavar="name", help="one of: %(choices)s"
    )
    query_parser.add_argument(
        "--tables",
        required=True,
        help="folder that holds sensor_readings.parquet and the others",
    )
    query_parser.add_argument(
        "--output",
        help="new folder for the result as Parquet; without it, the first rows are shown",
    )
    superseded_parser = subparsers.add_parser(
        "list-superseded", help="List the old state of a job that is safe to delete."
    )
    superseded_parser.add_argument(
        "--output", required=True, help="the job's output folder"
    )
    for job in JOBS:
        description = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            _to_kebab_case(job.__name__),
            help=description.splitlines()[0],
            description=description,
        )
        job_parser.set_defaults(job=job)
        _add_input_options(job_parser, _get_input_parameter(job))
        job_parser.add_argument(
            "--output", required=True, help="folder for results, progress and state"
        )
        for setting in _get_setting_parameters(job):
            _add_setting(job_parser, setting)
    return parser


def _add_input_options(
    parser: argparse.ArgumentParser, input_param: inspect.Parameter
) -> None:
    if input_param.annotation is DataFrame:
        parser.add_argument(
            "--input", required=True, help=f"Parquet table of {input_param.name}"
        )
        return
    if input_param.name == "messages":
        parser.add_argument(
            "--input",
            required=True,
            help="kafka://host:port/topic, or a Parquet table of messages",
        )
    elif input_param.name == "records":
        parser.add_argument(
            "--input",
            required=True,
            help="lines, a topic, or Parquet with lines or typed rows",
        )
        parser.add_argument(
            "--format", choices=["text", "topic", "parquet"], default="text"
        )
    elif input_param.name == "lines":
        parser.add_argument("--input", required=True, help="file or folder of lines")
        parser.add_argument(
            "--format",
            choices=["text", "parquet"],
            default="text",
            help="Parquet holds seq, file_name and line",
        )
    else:
        parser.add_argument(
            "--input",
            required=True,
            help=f"Parquet file or folder of {input_param.name}",
        )
    if input_param.name in ("messages", "records"):
        start_help = 'earliest, latest, or an offset for every partition, like {"0": 7040, "1": -2}; -2 reads all of one'
        parser.add_argument(
            "--start", type=_start_position, default="earliest", help=start_help
        )
    if input_param.name == "readings":
        parser.add_argument(
            "--by-delivery",
            action="store_true",
            help="hand over one delivery at a time",
        )
    if input_param.name != "messages":
        parser.add_argument(
            "--files-per-batch", type=int, help="most files in one micro-batch"
        )
    parser.add_argument(
        "--until",
        type=Until,
        choices=list(Until),
        default=Until.CAUGHT_UP,
        help="stop when caught up (default), also emit open windows as the input has ended, or run until stopped",
    )


def _add_setting(parser: argparse.ArgumentParser, setting: inspect.Parameter) -> None:
    flag = f"--{_to_kebab_case(setting.name)}"
    setting_type = _get_setting_type(setting)
    required = setting.default is inspect.Parameter.empty
    default = None if required else setting.default
    if setting_type is bool:
        parser.add_argument(flag, action="store_true")
    elif setting_type is DataFrame:
        parser.add_argument(flag, required=required, help="Parquet table")
    elif setting_type is Feed:
        parser.add_argument(
            flag,
            required=required,
            help="file or folder of lines; Parquet if named *.parquet",
        )
    elif typing.get_origin(setting_type) is Sequence:
        parser.add_argument(
            flag,
            type=typing.get_args(setting_type)[0],
            nargs="+",
            default=default,
            help="default: %(default)s",
        )
    else:
        help_text = None if default is None else "default: %(default)s"
        parser.add_argument(
            flag, type=setting_type, required=required, default=default, help=help_text
        )


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    settings = {}
    for setting in _get_setting_parameters(args.job):
        value = getattr(args, setting.name)
        if value and _get_setting_type(setting) is DataFrame:
            value = spark.read.parquet(value)
        elif value and _get_setting_type(setting) is Feed:
            value = (TableFeed if value.endswith(".parquet") else TextFeed)(
                spark, value, args.until
            )
        settings[setting.name] = value
    args.job(_open_input(spark, args), args.output, **settings)


def _open_input(spark: SparkSession, args: argparse.Namespace) -> DataFrame | Feed:
    input_param = _get_input_parameter(args.job)
    if input_param.annotation is DataFrame:
        return spark.read.parquet(args.input)
    input_format = getattr(args, "format", None)
    if input_param.name == "messages" or input_format == "topic":
        return create_topic_feed(spark, args.input, args.start, args.until)
    if input_param.name == "readings" and args.by_delivery:
        return DeliveryFeed(spark.read.parquet(args.input), args.until)
    feed_class = TextFeed if input_format == "text" else TableFeed
    return feed_class(spark, args.input, args.until, args.files_per_batch)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    result_df = QUERIES[args.name](spark, args.tables)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=False)


def _get_input_parameter(job: Callable) -> inspect.Parameter:
    return next(iter(inspect.signature(job).parameters.values()))


def _get_setting_parameters(job: Callable) -> list[inspect.Parameter]:
    return [
        p
        for p in inspect.signature(job).parameters.values()
        if p.kind is inspect.Parameter.KEYWORD_ONLY
    ]


def _get_setting_type(setting: inspect.Parameter) -> type:
    """Return the parameter's annotated type, stripping any ``| None``."""
    annotation = setting.annotation
    return (
        typing.get_args(annotation)[0]
        if isinstance(annotation, types.UnionType)
        else annotation
    )


def _start_position(text: str) -> StartPosition:
    if text in ("earliest", "latest"):
        return text
    return {
        int(partition): int(offset)
        for partition, offset in dict(json.loads(text)).items()
    }


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
