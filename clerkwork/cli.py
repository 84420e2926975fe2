"""Command-line interface: ``python -m clerkwork <command> --option value ...``.

Each command maps to a library function. Its parameters become CLI options and its docstring becomes the help text.
"""

import argparse
import inspect
import logging
import types
import typing
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clerkwork.plans.articles import jobs as article_jobs
from clerkwork.plans.articles import queries as article_queries
from clerkwork.plans.bots import jobs as bot_jobs
from clerkwork.plans.bots import queries as bot_queries
from clerkwork.plans.bots import streams as bot_streams
from clerkwork.plans.bots import upkeep as bot_upkeep
from clerkwork.plans.cards import jobs as card_jobs
from clerkwork.plans.cards import queries as card_queries
from clerkwork.plans.cards import streams as card_streams
from clerkwork.plans.credit import jobs as credit_jobs
from clerkwork.plans.credit import queries as credit_queries
from clerkwork.plans.locations import history as location_history
from clerkwork.plans.locations import jobs as location_jobs
from clerkwork.plans.locations import queries as location_queries
from clerkwork.plans.locations import streams as location_streams
from clerkwork.plans.meetings import jobs as meeting_jobs
from clerkwork.plans.meetings import queries as meeting_queries
from clerkwork.plans.meetings import streams as meeting_streams
from clerkwork.plans.meetings.reconcile import reconcile_meetings
from clerkwork.plans.model_inputs import queries as input_queries
from clerkwork.plans.rates import jobs as rate_jobs
from clerkwork.plans.rates import queries as rate_queries
from clerkwork.plans.rates import streams as rate_streams
from clerkwork.plans.staff import jobs as staff_jobs
from clerkwork.plans.staff import queries as staff_queries
from clerkwork.plans.staff import streams as staff_streams
from clerkwork.plans.students import queries as student_queries
from clerkwork.session import build_session
from clerkwork.sinks.database import append_database_rows, replace_database_table
from clerkwork.sinks.tables import append_rows, ensure_table, rebuild_table
from clerkwork.sources.database import Database
from clerkwork.storage import materialize
from clerkwork.streaming.batches import Pace

JOBS = (
    meeting_jobs.load_workbooks,
    meeting_jobs.upload_workbooks,
    meeting_jobs.rebuild_participants,
    meeting_jobs.run_calendar_job,
    meeting_jobs.refresh_participants,
    meeting_jobs.erase_employees,
    meeting_jobs.erase_leavers,
    meeting_jobs.find_employee_meetings,
    meeting_jobs.upsert_latest_invitations,
    meeting_jobs.split_invitations,
    meeting_jobs.estimate_invitees,
    meeting_jobs.publish_meetings,
    reconcile_meetings,
    meeting_streams.load_arriving_workbooks,
    meeting_streams.maintain_rosters,
    meeting_streams.count_daily_invitations,
    staff_jobs.append_staff_batch,
    staff_jobs.deliver_staff_batch,
    staff_jobs.deliver_staff_inserts,
    staff_jobs.replay_snapshots,
    staff_streams.propagate_staff_names,
    staff_streams.maintain_current_staff,
    rate_jobs.download_sheets,
    rate_jobs.download_to_csv,
    rate_jobs.convert_sheets,
    rate_jobs.backfill_csv,
    rate_jobs.upsert_rates,
    rate_streams.maintain_latest_rates,
    location_jobs.crawl_service,
    location_jobs.crawl_top_locations,
    location_jobs.store_top_locations,
    location_jobs.upsert_catalogue,
    location_history.merge_location_history,
    location_history.locations_as_of,
    location_streams.maintain_top_locations,
    article_jobs.look_up_headings,
    article_jobs.copy_database_table,
    card_jobs.mask_table,
    card_jobs.publish_cards,
    card_streams.mask_arriving_cards,
    credit_jobs.train_scoring_model,
    credit_jobs.train_amount_model,
    credit_jobs.score_applicants,
    credit_jobs.report_cutoffs,
    credit_jobs.size_loans,
    credit_jobs.export_credit_features,
    credit_jobs.offer_loans,
    bot_jobs.train_bot_model,
    bot_jobs.predict_bots,
    bot_jobs.prepare_session_features,
    bot_upkeep.retrain_bot_model,
    bot_upkeep.compare_bot_versions,
    bot_upkeep.audit_bot_labels,
    bot_streams.score_arriving_sessions,
)

REPORT_MODULES = (
    meeting_queries,
    staff_queries,
    student_queries,
    rate_queries,
    location_queries,
    article_queries,
    card_queries,
    credit_queries,
    bot_queries,
    input_queries,
)

CONVERTERS = {str: str, int: int, float: float, date: date.fromisoformat}


def discover_commands() -> dict[str, Callable]:
    """Map command names to jobs and reports (public functions that take ``data_dir`` and return a DataFrame)."""
    reports = [
        function
        for module in REPORT_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
        and inspect.signature(function).return_annotation is DataFrame
    ]
    return {
        function.__name__.replace("_", "-"): function for function in (*JOBS, *reports)
    }


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="clerkwork", description="Back-office data jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    for name, function in discover_commands().items():
        description = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in _get_cli_parameters(function):
            _add_option(subparser, parameter)
        if inspect.signature(function).return_annotation is DataFrame:
            subparser.add_argument(
                "--save-as", metavar="TABLE", help="replace this table with the result"
            )
            subparser.add_argument(
                "--save-in",
                metavar="DATABASE",
                help="the database that holds that table, if any",
            )
            subparser.add_argument(
                "--append",
                action="store_true",
                help="add to that table instead of replacing it",
            )
            subparser.add_argument(
                "--show",
                type=int,
                default=20,
                metavar="ROWS",
                help="rows to print (default: 20)",
            )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
    return parser


def run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a parsed command, then await its streaming query or optionally save and show its DataFrame."""
    function = discover_commands()[options.command]
    kwargs = {
        parameter.name: (
            Pace(options.every, options.files_per_batch)
            if parameter.annotation is Pace
            else getattr(options, parameter.name)
        )
        for parameter in _get_cli_parameters(function)
    }
    result = function(spark, **kwargs)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
        return
    if options.save_as and options.save_in:
        result = materialize(result)
        save = append_database_rows if options.append else replace_database_table
        save(result, Database.from_settings(spark, options.save_in), options.save_as)
    elif options.save_as and options.append:
        result = materialize(result)
        ensure_table(spark, options.save_as, result.schema)
        append_rows(result, options.save_as)
    elif options.save_as:
        result = rebuild_table(result, options.save_as)
    if options.show:
        result.show(options.show, truncate=100)


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("clerkwork").setLevel(logging.INFO)
    spark = build_session(
        f"clerkwork {options.command}",
        dict(setting.split("=", 1) for setting in options.conf),
    )
    try:
        run(spark, options)
    finally:
        spark.stop()


def _get_cli_parameters(function: Callable) -> list[inspect.Parameter]:
    return [
        parameter
        for name, parameter in inspect.signature(function).parameters.items()
        if name != "spark"
    ]


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    param_type = parameter.annotation
    if isinstance(param_type, types.UnionType):
        param_type = typing.get_args(param_type)[0]
    if param_type is Pace:
        parser.add_argument(
            "--every",
            metavar="INTERVAL",
            help="keep running, for example every '1 minute'",
        )
        parser.add_argument(
            "--files-per-batch", type=int, help="the most files in one batch"
        )
    elif param_type is bool:
        parser.add_argument(flag, action="store_true")
    elif typing.get_origin(param_type) is list:
        parser.add_argument(
            flag,
            type=CONVERTERS[typing.get_args(param_type)[0]],
            nargs="+",
            required=True,
        )
    elif parameter.default is inspect.Parameter.empty:
        parser.add_argument(flag, type=CONVERTERS[param_type], required=True)
    else:
        parser.add_argument(
            flag,
            type=CONVERTERS[param_type],
            default=parameter.default,
            help="default: %(default)s",
        )
