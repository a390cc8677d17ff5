"""Command-line interface. Run ``python -m costloom <command> --help`` for usage."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from costloom.functions.dates import as_utc, month_start
from costloom.operators.load_totals import billing_control_totals, shard_control_totals
from costloom.operators.relational import literal_rows
from costloom.operators.sheets import SHEET_CELLS
from costloom.operators.usage import usage_scope_totals
from costloom.operators.workbook import blank_workload_sheet, load_blocks
from costloom.plans import (
    corrections,
    customer_history,
    loads,
    mail_ingest,
    monthly_close,
    reviews,
    sheets,
    workload_run,
)
from costloom.queries.index import all_queries
from costloom.session import build_session
from costloom.settings import DEFAULTS, Settings
from costloom.sources.filesystem import Folder
from costloom.sources.schemas import SCHEMAS
from costloom.sources.shards import load_shard_map, read_sharded_tables
from costloom.sources.stored import save_table, list_superseded_folders
from costloom.sources.tables import Tables, read_validated
from costloom.sources.usage_folder import write_usage_folder
from costloom.sources.validation import InputError
from costloom.streaming import billing, cost_responses, usage
from costloom.streaming.runner import read_stream

log = logging.getLogger(__name__)

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], DataFrame]


def _load_tables(spark: SparkSession, args: Arguments) -> Tables:
    if getattr(args, "shards", None):
        return read_sharded_tables(spark, load_shard_map(args.shards))
    if not args.input:
        raise InputError("this command needs --input")
    return Tables.in_folder(spark, args.input)


def _save_and_reload(df: DataFrame, args: Arguments) -> DataFrame:
    if not args.save:
        return df
    options = (
        {"header": True, "escape": '"', "multiLine": True}
        if args.format == "csv"
        else {}
    )
    df.write.options(**options).save(args.save, args.format)
    return df.sparkSession.read.options(**options).load(
        args.save, args.format, df.schema
    )


def close(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write last month's four report blocks to the ledger."""
    run_args = _load_tables(spark, args), args.as_of, args.output, args.settings
    if args.mail:
        return monthly_close.close_from_archive(spark, args.mail, *run_args)
    return monthly_close.close_month(spark, *run_args)


def correct(spark: SparkSession, args: Arguments) -> DataFrame:
    """Apply workbook corrections to the ledger, rerun the close and show the changed values."""
    tables = _load_tables(spark, args)
    if args.entries:
        export_df = read_validated(
            spark, args.entries, SCHEMAS["ledger_entry"], "the export"
        )
    else:
        export_df = tables.ledger_entry
    ledger = monthly_close.open_ledger(spark, args.ledger or args.output)
    changes_df = corrections.correct_and_close(
        spark, tables, ledger, export_df, args.as_of, args.output, args.settings
    )
    return _save_and_reload(changes_df.where("change_kind != 'same'"), args)


def append_month(spark: SparkSession, args: Arguments) -> DataFrame:
    """Append last month to a workbook's sheets, preserving manually entered cells."""
    if args.cells:
        cells_df = read_validated(spark, args.cells, SHEET_CELLS, "the workbook")
    else:
        cells_df = sheets.read_sheets(spark, args.output)
    run_args = args.as_of, args.output, args.settings, args.layout
    return _save_and_reload(
        sheets.append_to_workbook(
            spark, _load_tables(spark, args), cells_df, *run_args
        ),
        args,
    )


def workbook(spark: SparkSession, args: Arguments) -> DataFrame:
    """Publish a range of ledger months as workbook cells."""
    ledger = monthly_close.open_ledger(spark, args.ledger or args.output)
    cells_df = monthly_close.publish_workbook(
        ledger, args.first, args.last, args.output, args.settings, args.layout
    )
    return _save_and_reload(cells_df, args)


def backfill(spark: SparkSession, args: Arguments) -> DataFrame:
    """Backfill the ledger for a range of past months."""
    return monthly_close.backfill(
        spark,
        _load_tables(spark, args),
        args.first,
        args.last,
        args.as_of,
        args.output,
        args.settings,
        rebuild=args.rebuild,
    )


def account_costs(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write last month's cost per account to the ledger."""
    return monthly_close.record_account_costs(
        spark, _load_tables(spark, args), args.as_of, args.output
    )


def ingest_mail(spark: SparkSession, args: Arguments) -> DataFrame:
    """Land, validate and aggregate the usage reports closest to the start of this month."""
    tables = _load_tables(spark, args)
    anchor_dates = [month_start(args.as_of)]
    return mail_ingest.ingest_usage_mail(
        spark, tables, anchor_dates, args.output, args.settings
    )


def workloads(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write the 29 tenant, seat and storage metrics."""
    tables = _load_tables(spark, args)
    return workload_run.run_workload_figures(
        spark, tables, args.as_of, args.output, args.settings
    )


def snapshot(spark: SparkSession, args: Arguments) -> DataFrame:
    """Populate the workload sheet and save it as this month's snapshot."""
    template_df = blank_workload_sheet(spark)
    if args.template:
        reader = spark.read.schema("cell string, cell_text string")
        template_df = reader.csv(
            args.template, header=True, enforceSchema=False, escape='"'
        )
    tables = _load_tables(spark, args)
    return workload_run.publish_snapshot(
        spark, tables, args.as_of, template_df, args.output
    )


def load_billing(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load a CSV export of billing lines, overwriting the months it contains."""
    multi_line = not args.single_line
    billing_df = loads.load_billing_export(
        spark, args.export, args.output, multi_line=multi_line
    )
    return billing_control_totals(billing_df, args.settings)


def index_mail(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write a flat index of a mail archive and save its malformed lines."""
    index_df = loads.index_mail_archive(spark, args.archive, args.output)
    return save_table(index_df, f"{args.output}/mail_index")


def load_mail(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load a mail archive's messages and attachments into input tables."""
    if not args.mail:
        raise InputError("this command needs --mail")
    return loads.load_mail_archive(spark, args.mail, args.output)["mail_message"].drop(
        "payload"
    )


def land_mail(spark: SparkSession, args: Arguments) -> DataFrame:
    """Land the most recently received attachment for each report file name."""
    landed_df = mail_ingest.land_attachments(
        spark, _load_tables(spark, args), args.output, args.settings
    )
    if args.files_to:
        write_usage_folder(landed_df, args.files_to)
    return landed_df.drop("content")


def scan_usage(spark: SparkSession, args: Arguments) -> DataFrame:
    """Save the records from a folder of usage CSV files and aggregate them by scope."""
    usage_df = loads.scan_usage_folder(spark, args.files, args.output)
    return usage_scope_totals(
        save_table(usage_df, f"{args.output}/usage_records"), args.settings
    )


def load_usage_files(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load a folder of usage CSV files into the customer history."""
    return customer_history.load_usage_folder(
        spark, args.files, args.output, args.settings
    )


def load_shards(spark: SparkSession, args: Arguments) -> DataFrame:
    """Copy the operational tables of all shards into combined tables."""
    if not args.shards:
        raise InputError("this command needs --shards")
    tables = loads.combine_shards(spark, load_shard_map(args.shards), args.output)
    return shard_control_totals(tables)


def load_usage(spark: SparkSession, args: Arguments) -> DataFrame:
    """Merge usage files into the customer history and the state history."""
    usage_df = _load_tables(spark, args).usage_snapshot
    customer_history.load_history(usage_df, args.output, args.settings)
    return customer_history.merge_state_history(usage_df, args.output, args.settings)


def audit(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write an audit of orphaned, mismatched and duplicate operational rows."""
    return reviews.audit_references(_load_tables(spark, args), args.output)


def clean_ledger(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write the workbook's entries without the duplicate months created by reruns."""
    return reviews.clean_ledger(_load_tables(spark, args).ledger_entry, args.output)


def segments(spark: SparkSession, args: Arguments) -> DataFrame:
    """Cluster customers by storage mix and write the segment centroids."""
    return reviews.publish_segments(_load_tables(spark, args), args.output)


def stream_daily_cost(spark: SparkSession, args: Arguments) -> DataFrame:
    """Update daily costs from a stream of billing lines."""
    billing_df = read_stream(spark, "billing_line", args.inbox)
    billing.track_daily_cost(billing_df, args.output, args.interval).awaitTermination()
    return billing.daily_cost_table(spark, args.output).read()


def stream_budgets(spark: SparkSession, args: Arguments) -> DataFrame:
    """Update budget alerts from a stream of billing lines."""
    billing_df = read_stream(spark, "billing_line", args.inbox)
    ledger_df = _load_tables(spark, args).ledger_entry
    billing.track_budgets(
        billing_df, ledger_df, args.output, args.interval
    ).awaitTermination()
    return billing.read_budget_alerts(spark, args.output)


def stream_mail(spark: SparkSession, args: Arguments) -> DataFrame:
    """Land and aggregate usage files from a stream of report emails."""
    messages_df = read_stream(spark, "mail_message", args.inbox)
    attachments_df = _load_tables(spark, args).mail_attachment
    streaming_query = usage.track_mail_usage(
        messages_df, attachments_df, args.output, args.settings, args.interval
    )
    streaming_query.awaitTermination()
    return usage.file_totals_table(spark, args.output).read()


def stream_customers(spark: SparkSession, args: Arguments) -> DataFrame:
    """Maintain the latest record for each customer from a stream of usage rows."""
    usage_df = read_stream(spark, "usage_snapshot", args.inbox)
    usage.track_customers(
        usage_df, args.output, args.settings, args.interval
    ).awaitTermination()
    return usage.customers_table(spark, args.output).read()


def stream_responses(spark: SparkSession, args: Arguments) -> DataFrame:
    """Maintain each account's latest monthly cost from a stream of billing responses."""
    responses_df = read_stream(spark, "cost_response", args.inbox)
    streaming_query = cost_responses.track_response_costs(
        responses_df, args.output, args.settings, args.interval
    )
    streaming_query.awaitTermination()
    return cost_responses.response_costs_table(spark, args.output).read()


def superseded(spark: SparkSession, args: Arguments) -> DataFrame:
    """List the table folders superseded by later writes."""
    rows = [
        {"folder": folder}
        for table in Folder(spark, args.output).glob("*")
        for folder in list_superseded_folders(spark, f"{args.output}/{table}")
    ]
    return _save_and_reload(literal_rows(spark, rows, "folder string"), args)


def query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a report or an analysis by name."""
    query_fn = all_queries()[args.name]
    query_params = inspect.signature(query_fn).parameters
    options = {
        name: getattr(args, name)
        for name in ("as_of", "settings")
        if name in query_params
    }
    if not args.input:
        raise InputError("this command needs --input")
    return _save_and_reload(query_fn(spark, args.input, **options), args)


def month(text: str) -> date:
    """Parse a yyyy-MM string into the first day of that month."""
    return date.fromisoformat(f"{text}-01")


def moment(text: str) -> datetime:
    """Parse an ISO date or timestamp, assuming UTC if no time zone is given."""
    return as_utc(datetime.fromisoformat(text))


def spark_option(text: str) -> tuple[str, str]:
    """Parse a Spark option in key=value format."""
    key, value = text.split("=", 1)
    return key, value


_STREAM_OPTIONS = ("--inbox", "--output", "--interval")
COMMANDS: dict[Command, Sequence[str]] = {
    close: ("--input", "--mail", "--output", "--as-of"),
    correct: (
        "--input",
        "--entries",
        "--ledger",
        "--output",
        "--as-of",
        "--save",
        "--format",
    ),
    append_month: (
        "--input",
        "--cells",
        "--layout",
        "--output",
        "--as-of",
        "--save",
        "--format",
    ),
    workbook: (
        "--ledger",
        "--first",
        "--last",
        "--layout",
        "--output",
        "--save",
        "--format",
    ),
    backfill: ("--input", "--output", "--as-of", "--first", "--last", "--rebuild"),
    account_costs: ("--input", "--output", "--as-of"),
    ingest_mail: ("--input", "--output", "--as-of"),
    workloads: ("--input", "--shards", "--output", "--as-of"),
    snapshot: ("--input", "--shards", "--output", "--as-of", "--template"),
    load_billing: ("--export", "--output", "--single-line"),
    index_mail: ("--archive", "--output"),
    load_mail: ("--mail", "--output"),
    land_mail: ("--input", "--output", "--files-to"),
    scan_usage: ("--files", "--output"),
    load_usage_files: ("--files", "--output"),
    load_shards: ("--shards", "--output"),
    load_usage: ("--input", "--output"),
    audit: ("--input", "--shards", "--output"),
    clean_ledger: ("--input", "--output"),
    segments: ("--input", "--shards", "--output"),
    stream_daily_cost: _STREAM_OPTIONS,
    stream_budgets: ("--input", *_STREAM_OPTIONS),
    stream_mail: ("--input", *_STREAM_OPTIONS),
    stream_customers: _STREAM_OPTIONS,
    stream_responses: _STREAM_OPTIONS,
    superseded: ("--output", "--save", "--format"),
    query: ("name", "--input", "--as-of", "--save", "--format"),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser from the subcommands and options listed in ``COMMANDS``."""
    options = {
        "name": {
            "choices": sorted(all_queries()),
            "metavar": "NAME",
            "help": "%(choices)s",
        },
        "--input": {"help": "folder with the input tables as <table>.parquet"},
        "--shards": {
            "help": "TOML file with each shard's table locations, in place of --input"
        },
        "--export": {"required": True, "help": "file or folder of CSV billing lines"},
        "--single-line": {"action": "store_true", "help": "no field has a line break"},
        "--archive": {
            "required": True,
            "help": "file or folder of mails as JSON lines",
        },
        "--mail": {
            "help": "archive with JSON lines in mail_message/ and mail_attachment/"
        },
        "--ledger": {"help": "output folder of the close, if it is not --output"},
        "--entries": {
            "help": "Parquet export of all workbook entries, if not that of --input"
        },
        "--cells": {
            "help": "Parquet table of the workbook's cells, if not that of the last run"
        },
        "--layout": {
            "type": load_blocks,
            "help": "TOML file with each report's sheet and cells",
        },
        "--files": {"required": True, "help": "folder of usage CSV files"},
        "--files-to": {"help": "new folder to save the payloads in as files"},
        "--inbox": {"required": True, "help": "folder in which Parquet files arrive"},
        "--output": {"required": True, "help": "folder for the stored tables"},
        "--save": {"help": "new folder to write the result to"},
        "--format": {"choices": ("parquet", "csv", "json"), "default": "parquet"},
        "--as-of": {
            "type": moment,
            "default": datetime.now(UTC),
            "help": "run date or time",
        },
        "--first": {"type": month, "required": True, "help": "first month, as yyyy-MM"},
        "--last": {"type": month, "required": True, "help": "last month, as yyyy-MM"},
        "--rebuild": {
            "action": "store_true",
            "help": "redo months that are already stored",
        },
        "--template": {"help": "CSV file with the columns cell and cell_text"},
        "--interval": {
            "help": "keep running, with a batch every interval, such as '5 minutes'"
        },
        "--settings": {
            "type": Settings.from_toml,
            "default": DEFAULTS,
            "help": "TOML file",
        },
        "--conf": {
            "type": spark_option,
            "action": "append",
            "default": [],
            "help": "KEY=VALUE",
        },
        "--show": {"type": int, "default": 50, "help": "rows of the result to print"},
    }
    parser = argparse.ArgumentParser(
        prog="costloom", description="Cloud cost and usage reports."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, option_names in COMMANDS.items():
        summary = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        for name in (*option_names, "--settings", "--conf", "--show"):
            subparser.add_argument(name, **options[name])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, print the first rows of its result and return the exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("costloom").setLevel(logging.INFO)
    spark = build_session(f"costloom {args.command.__name__}", dict(args.conf))
    try:
        result_df = args.command(spark, args)
    except InputError as error:
        log.error("%s%s", error, f": {error.__cause__}" if error.__cause__ else "")
        return 1
    if args.show:
        result_df.show(args.show, truncate=False)
    return 0
