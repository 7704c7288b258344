"""Command-line interface. Each command runs a job or report, with options from its signature."""

import argparse
import dataclasses
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from typing import Any, get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from loadbay.operators.differences import row_differences
from loadbay.operators.profile import profile_columns
from loadbay.plans import intake, transfers
from loadbay.plans.names import audited, controls, recovery, totals, yearly
from loadbay.plans.names import reports as name_reports
from loadbay.plans.names.lines import sort_out_lines
from loadbay.plans.orders import estimates, history, loads
from loadbay.plans.orders import models as order_models
from loadbay.plans.orders import reports as order_reports
from loadbay.plans.requests import extracts, incidents, updates
from loadbay.plans.requests import models as request_models
from loadbay.plans.requests import reports as request_reports
from loadbay.session import build_session
from loadbay.sinks.archive import archive_files, verify_archive
from loadbay.sinks.progress import Progress, SavedProgress
from loadbay.sinks.tables import append_table, copy_table, superseded_paths
from loadbay.sources.listing import HeaderSpec, skipped_files
from loadbay.sources.tables import scan_table, sql_query
from loadbay.streaming import names as name_streams
from loadbay.streaming import orders as order_streams
from loadbay.streaming import requests as request_streams

COMMANDS: dict[str, dict[str, Callable]] = {
    "tables": {
        "load-csv": transfers.load_csv,
        "load-printed": transfers.load_printed,
        "skipped-files": skipped_files,
        "sql": sql_query,
        "copy": copy_table,
        "export": transfers.export_table,
        "export-since": transfers.export_since,
        "verify-export": transfers.verify_export,
        "compare": row_differences,
        "archive": archive_files,
        "verify-archive": verify_archive,
        "profile": profile_columns,
        "superseded": superseded_paths,
    },
    "names": {
        "take-in": intake.take_in_name_files,
        "copy-and-summarize": totals.copy_and_summarize,
        "load-to-export": totals.load_to_export,
        "validate": sort_out_lines,
        "audited-load": audited.audited_load,
        "load-pending": audited.load_pending_files,
        "recover-quoted": recovery.recover_quoted_lines,
        "withdraw": recovery.withdraw_files,
        "load-yearly": yearly.load_yearly_files,
        "start-totals": totals.start_name_totals,
        "merge-totals": totals.merge_name_files,
        "reconcile-audit": controls.reconcile_audit,
        "daily-loads": controls.daily_loads,
        "duplicate-files": controls.duplicate_files,
        "count-lists": name_reports.counts_by_name,
        "top": name_reports.top_names,
        "frequent": name_reports.frequent_names,
        "gender-split": name_reports.gender_split,
        "yearly-ranks": name_reports.yearly_ranks,
        "spelling-families": name_reports.spelling_families,
        "stream-load": name_streams.load_arriving_files,
        "stream-totals": name_streams.total_by_gender,
    },
    "orders": {
        "take-in": intake.take_in_order_files,
        "clean-and-route": loads.clean_and_route,
        "load-whole-files": loads.load_whole_files,
        "conform": loads.conform_orders,
        "audit": loads.audit_order_files,
        "write-clean-lines": loads.write_clean_lines,
        "append": history.append_orders,
        "merge": history.merge_orders,
        "remove-copies": history.remove_copies,
        "repair-feedback": history.repair_feedback,
        "compact": history.compact_by_month,
        "daily-revenue": order_reports.daily_revenue,
        "scorecard": order_reports.scorecard,
        "top-dishes": order_reports.top_dishes,
        "late-arrivals": order_reports.late_arrivals,
        "feed-gaps": order_reports.feed_gaps,
        "status-transitions": order_reports.status_transitions,
        "cube": order_reports.totals_cube,
        "customers": order_reports.customer_summary,
        "retention": order_reports.cohort_retention,
        "restaurant-customers": estimates.customers_per_restaurant,
        "rolling-customers": estimates.rolling_customers,
        "amount-quantiles": estimates.amount_quantiles,
        "dish-sets": order_models.dish_sets,
        "predict-delivery": order_models.delivery_chances,
        "predict-rating": order_models.feedback_ratings,
        "stream-route": order_streams.route_arriving_orders,
        "stream-hourly": order_streams.count_orders_by_hour,
        "stream-distinct": order_streams.store_distinct_orders,
    },
    "requests": {
        "export-new": extracts.export_since_last_run,
        "export-corrections": extracts.export_corrections,
        "export-by-month": extracts.export_by_month,
        "monthly-manifest": extracts.monthly_manifest,
        "consolidate": extracts.consolidate_extracts,
        "merge": updates.merge_updates,
        "merge-and-export": extracts.merge_and_export,
        "field-changes": updates.field_changes,
        "status-history": updates.write_status_history,
        "zoned-cutoffs": request_reports.zoned_cutoffs,
        "resolution-times": request_reports.resolution_times,
        "backlog": request_reports.daily_backlog,
        "hotspots": request_reports.hotspots,
        "nearby-duplicates": incidents.nearby_duplicates,
        "incidents": incidents.incident_groups,
        "predict-resolution": request_models.resolution_forecast,
        "service-areas": request_models.service_areas,
        "start-current": request_streams.start_current_requests,
        "stream-updates": request_streams.apply_arriving_updates,
        "stream-export": request_streams.export_arriving_requests,
    },
}

# argparse settings for each parameter type. Any other type is parsed as a plain string.
_ARGPARSE_KWARGS_BY_TYPE: dict[Any, dict[str, Any]] = {
    int: {"type": int},
    float: {"type": float},
    datetime: {"type": datetime.fromisoformat, "metavar": "ISO_TIME"},
    Sequence[str]: {"nargs": "+"},
    Mapping[str, Any]: {"type": json.loads, "metavar": "JSON"},
    DataFrame: {"metavar": "TABLE"},
    HeaderSpec: {"metavar": "yes|no|TABLE"},
    Progress: {"metavar": "FOLDER"},
    SavedProgress: {"metavar": "FOLDER"},
}

# Parameters of these dataclass types expand to one option per field.
_TARGET_GROUPS = (audited.AuditedTargets, loads.OrderTables)


def _add_options(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    annotation = parameter.annotation
    names = [parameter.name]
    if annotation in _TARGET_GROUPS:
        names = [field.name for field in dataclasses.fields(annotation)]
    kwargs = next(
        (
            _ARGPARSE_KWARGS_BY_TYPE[t]
            for t in (annotation, *get_args(annotation))
            if t in _ARGPARSE_KWARGS_BY_TYPE
        ),
        {},
    )
    for name in names:
        flag = f"--{name.replace('_', '-')}"
        parser.add_argument(
            flag, required=parameter.default is parameter.empty, **kwargs
        )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "loadbay", description="TABLE is a name or a Parquet path."
    )
    groups = parser.add_subparsers(required=True)
    for group, jobs in COMMANDS.items():
        commands = groups.add_parser(group).add_subparsers(
            required=True, metavar="COMMAND"
        )
        for name, job in jobs.items():
            doc = inspect.getdoc(job)
            command = commands.add_parser(
                name, help=doc.splitlines()[0], description=doc
            )
            command.set_defaults(job=job, output=None)
            signature = inspect.signature(job)
            for parameter in signature.parameters.values():
                if parameter.annotation is not SparkSession:
                    _add_options(command, parameter)
            if signature.return_annotation not in (
                None,
                str,
                list[str],
                StreamingQuery,
            ):
                command.add_argument("--output", help="append the result to this table")
    return parser


def _resolve_argument(
    spark: SparkSession, parameter: inspect.Parameter, options: dict[str, Any]
) -> Any:
    annotation = parameter.annotation
    if annotation is SparkSession:
        return spark
    if annotation in _TARGET_GROUPS:
        return annotation(
            *(options[field.name] for field in dataclasses.fields(annotation))
        )
    value = options[parameter.name]
    if value is None:
        return parameter.default
    if annotation == HeaderSpec and value in ("yes", "no"):
        return value == "yes"
    accepted_types = {annotation, *get_args(annotation)}
    if DataFrame in accepted_types:
        return scan_table(spark, value)
    if accepted_types & {Progress, SavedProgress}:
        return SavedProgress(spark, value)
    return value


def _handle_result(result: Any, output: str | None) -> None:
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame) and output:
        append_table(result, output)
    elif isinstance(result, DataFrame):
        result.show(truncate=False)
    elif dataclasses.is_dataclass(result):
        for name, value in vars(result).items():
            print(f"{name}:")
            _handle_result(value, output)
    elif isinstance(result, list):
        print(*result, sep="\n")
    elif result is not None:
        print(result)


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("loadbay").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    parameters = inspect.signature(options.job).parameters.values()
    result = options.job(
        *(
            _resolve_argument(spark, parameter, vars(options))
            for parameter in parameters
        )
    )
    _handle_result(result, options.output)
