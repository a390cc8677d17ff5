"""Jobs that load raw exports into typed tables and quarantine invalid records."""

import logging
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, expr, isnull, lit, trunc, when

from costloom.catalog import USAGE_HEADERS
from costloom.operators.cost_responses import flatten_responses, unreadable_responses
from costloom.operators.csv_lines import split_files
from costloom.operators.mail import with_envelope
from costloom.operators.relational import union_all
from costloom.operators.skew import broadcast_if_small
from costloom.operators.usage import creation_date
from costloom.operators.usage_csv import chunk_problems, folder_layouts, folder_records
from costloom.session import run_concurrently, materialize
from costloom.sources.billing_export import read_billing_export
from costloom.sources.filesystem import Folder
from costloom.sources.mail_archive import MAIL_TABLES, read_mail_archive
from costloom.sources.schemas import SHARDED_TABLES
from costloom.sources.shards import ShardMap, read_sharded
from costloom.sources.stored import has_finished_write, load_table, save_table
from costloom.sources.tables import billing_table, read_billing_table
from costloom.sources.usage_folder import get_file_names, read_usage_lines

log = logging.getLogger(__name__)


def set_aside(rows: DataFrame, path: str) -> None:
    """Write rejected rows to a quarantine table and log a warning if there are any."""
    observation = Observation()
    save_table(rows.observe(observation, expr("count(*) AS n")), path)
    if observation.get["n"]:
        log.warning("%d rows were set aside in %s", observation.get["n"], path)


def load_billing_export(
    spark: SparkSession, export: str, output: str, *, multi_line: bool = True
) -> DataFrame:
    """Load a CSV export, overwriting the month partitions it covers, and return the full table.

    Valid and invalid records are written in the same pass. Invalid records are then copied to
    ``billing_rejects`` with their ``export`` and, if parseable, their ``usage_month``. Rejects from
    previous loads are retained until their month or export is reloaded.

    Each record is written by the task that reads it. Only multiline records, and records that the
    task cannot distinguish from them, are deferred to a second write.
    """
    observations = []
    month = trunc("usage_date", "MM")
    metrics = expr("count(problem) AS unfit"), expr(
        "collect_set(usage_month) AS months"
    )

    def prepare_write(records: DataFrame) -> DataFrame:
        observations.append(observation := Observation())
        rows = records.withColumn("usage_month", when(isnull("problem"), month))
        return rows.observe(observation, *metrics)

    table = billing_table(spark, output)
    with table.transaction() as txn:
        deferred_records = read_billing_export(
            spark,
            export,
            multi_line=multi_line,
            sink=lambda df: txn.write_ahead(prepare_write(df)),
        )
        txn.replace(prepare_write(deferred_records), rebalance=False)
    reject_count = sum(observation.get["unfit"] for observation in observations)
    loaded_months = [
        m for observation in observations for m in observation.get["months"]
    ]

    rejects_path = f"{output}/billing_rejects"
    export_uri = lit(Folder(spark, export).uri())
    rejects = table.read().where(isnull("usage_month") & lit(reject_count > 0))
    rejects = rejects.select(
        "problem", "record", month.alias("usage_month"), export_uri.alias("export")
    )
    if has_finished_write(spark, rejects_path):
        is_reloaded = col("usage_month").isin(loaded_months) | (
            col("export") == export_uri
        )
        existing_rejects = union_all(
            [rejects.limit(0), load_table(spark, rejects_path)]
        )
        rejects = rejects.union(existing_rejects.where(~is_reloaded.eqNullSafe(True)))
    set_aside(rejects, rejects_path)
    return read_billing_table(spark, output)


def combine_shards(
    spark: SparkSession, shards: ShardMap, output: str
) -> dict[str, DataFrame]:
    """Union and save each operational table across all shards, and return the tables by name.

    Every location is opened and validated before the first table is written.
    """
    writes = [
        partial(save_table, read_sharded(spark, shards, name), f"{output}/{name}")
        for name in SHARDED_TABLES
    ]
    return dict(zip(SHARDED_TABLES, run_concurrently(spark, *writes), strict=True))


def index_mail_archive(spark: SparkSession, archive: str, output: str) -> DataFrame:
    """Return a flat, deduplicated message index, writing malformed lines to ``unreadable_mail``."""
    index_cols = ["message_id", "received_at", "subject", "attachment_count"]
    reject_cols = ["source_file", "unreadable_line"]
    messages = with_envelope(read_mail_archive(spark, archive))
    lines = materialize(messages.select(*index_cols, *reject_cols), "mail-index")
    malformed = lines.where("unreadable_line IS NOT NULL").select(*reject_cols)
    set_aside(malformed, f"{output}/unreadable_mail")
    return lines.where("unreadable_line IS NULL").select(*index_cols).distinct()


def load_mail_archive(
    spark: SparkSession, archive: str, output: str
) -> dict[str, DataFrame]:
    """Save deduplicated messages and attachments as input tables and return the tables by name.

    The archive must have a JSON Lines folder for each of ``MAIL_TABLES``. Each load overwrites the
    previous one. Malformed lines are quarantined in ``unreadable_mail``.
    """
    reject_cols = ["source_file", "unreadable_line"]

    def load(name: str) -> tuple[DataFrame, DataFrame]:
        lines = materialize(read_mail_archive(spark, f"{archive}/{name}", name), name)
        valid = lines.where("unreadable_line IS NULL").drop(*reject_cols).distinct()
        malformed = lines.where("unreadable_line IS NOT NULL").select(*reject_cols)
        return save_table(valid, f"{output}/{name}"), malformed

    tables, rejects = zip(
        *run_concurrently(spark, *(partial(load, name) for name in MAIL_TABLES))
    )
    set_aside(union_all(rejects), f"{output}/unreadable_mail")
    return dict(zip(MAIL_TABLES, tables, strict=True))


class UsageFolder(NamedTuple):
    """A parsed folder: file names, records of valid files, and errors for files with no records."""

    names: DataFrame
    records: DataFrame
    problems: DataFrame


def parse_usage_folder(spark: SparkSession, folder: str) -> UsageFolder:
    """Parse each file in one scan using its own header, without holding a whole file in a task."""
    lines = read_usage_lines(spark, folder)
    file_names = get_file_names(lines)
    split = split_files(lines)
    layouts = broadcast_if_small(folder_layouts(file_names, split))
    file_errors = chunk_problems(layouts, ["file_name"])
    return UsageFolder(file_names, folder_records(split.records, layouts), file_errors)


def scan_usage_folder(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Return a folder's usage records, listing empty or rejected files in ``unusable_files``."""
    parsed = parse_usage_folder(spark, folder)
    set_aside(parsed.problems, f"{output}/unusable_files")
    return parsed.records.select("file_name", creation_date(), *USAGE_HEADERS)


def unnest_cost_responses(responses: DataFrame, output: str) -> DataFrame:
    """Flatten saved responses into groups, writing malformed ones to ``unreadable_responses``."""
    set_aside(unreadable_responses(responses), f"{output}/unreadable_responses")
    return flatten_responses(responses)
