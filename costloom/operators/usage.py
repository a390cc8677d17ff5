"""Aggregations and data quality checks for the customer rows in usage files."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, explode, max_by, when

from costloom.catalog import (
    ACTIVE_STATES,
    USAGE_FILE_INFIX,
    USAGE_MEASURES,
    USAGE_TOTALS,
)
from costloom.functions.dates import ISO_DATE, extract_date
from costloom.functions.labels import in_list_sql, quoted
from costloom.functions.numbers import (
    MEASURE_TYPE,
    parse_decimal_or_zero,
    parse_decimal,
    total,
    totals,
)
from costloom.operators.relational import (
    literal_rows,
    totals_on_grid,
    explode_values,
    explode_matches,
)
from costloom.operators.skew import broadcast_if_small
from costloom.settings import DEFAULTS, Settings

COUNTED_TYPES = ("Paid", "Eval")

# These predicates are case- and whitespace-sensitive, and evaluate to false for nulls.
IS_LIVE = f"({in_list_sql('customer_state', ACTIVE_STATES)}) IS TRUE"
IS_PAYING = f"({IS_LIVE} AND customer_type <=> 'Paid')"


def creation_date() -> Column:
    """Parse the date suffix of ``file_name``, returning null if it is missing or invalid."""
    return extract_date("file_name", rf"_({ISO_DATE})\.csv\z").alias("creation_date")


def with_snapshot(df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add ``deployment`` and ``snapshot_date``; the date is null if the file name is invalid."""
    deployments = "|".join(map(re.escape, settings.deployments))
    pattern = rf"\A(?:{deployments}){USAGE_FILE_INFIX}({ISO_DATE})\.csv\z"
    # Wrap the date in a generator so downstream filters reuse the value instead of reparsing it.
    snapshot_date = explode(array(extract_date("file_name", pattern))).alias(
        "snapshot_date"
    )
    deployment = F.expr(
        f"substring_index(file_name, '{USAGE_FILE_INFIX}', 1) AS deployment"
    )
    return df.select("*", deployment, snapshot_date)


def coerce_measures(
    usage: DataFrame, measures: Sequence[str] = USAGE_MEASURES
) -> DataFrame:
    """Parse measures as decimals; blank and malformed values, such as ``1,234``, become 0."""
    return usage.withColumns(
        {name: parse_decimal_or_zero(name, MEASURE_TYPE) for name in measures}
    )


def live_customers(
    usage: DataFrame, customer_types: Sequence[str] = COUNTED_TYPES
) -> DataFrame:
    """Filter to active customers of the given types and parse their measures."""
    active = usage.where(in_list_sql("customer_state", ACTIVE_STATES))
    return coerce_measures(active.where(in_list_sql("customer_type", customer_types)))


def scope_files(df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add ``scope`` based on the deployment names contained in each row's file name.

    A row is duplicated if its file name matches both scopes and dropped if it matches neither.
    """
    conditions = {
        scope: " OR ".join(
            f"contains(lower(file_name), {quoted(name.lower())})" for name in names
        )
        for scope, names in settings.scopes.items()
        if names
    }
    return explode_matches(df, "scope", conditions)


def total_usage(usage: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count active evaluation and paid rows by ``keys``, and sum the paid rows' measures.

    Customers are not deduplicated. Measures are parsed only for paid rows.
    """
    is_paid = F.expr("live_type = 'Paid'")
    return (
        usage.withColumn("live_type", F.expr(f"if({IS_LIVE}, customer_type, NULL)"))
        .groupBy(*keys)
        .agg(
            F.expr("count_if(live_type = 'Eval') AS eval_count"),
            count_if(is_paid).alias("paid_count"),
            *(
                total(when(is_paid, parse_decimal(name, MEASURE_TYPE))).alias(name)
                for name in USAGE_MEASURES
            ),
        )
    )


def usage_by_file(usage: DataFrame) -> DataFrame:
    """Return each file's date and six usage totals, which are 0 if it has no active rows."""
    return total_usage(usage, ["file_name"]).select(
        "file_name", creation_date(), *USAGE_TOTALS
    )


def usage_scope_totals(usage: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Aggregate usage by scope and file, plus a grand total per scope with an empty file name."""
    grand_totals = literal_rows(
        usage.sparkSession,
        [
            {"scope": scope, "file_name": "", "is_total": True}
            for scope in settings.scopes
        ],
        "scope string, file_name string, is_total boolean",
    )
    file_totals = scope_files(total_usage(usage, ["file_name"]), settings)
    rollup_rows = explode_values(file_totals, "is_total", [False, True]).withColumn(
        "file_name", F.expr("if(is_total, '', file_name)")
    )
    return totals_on_grid(grand_totals, rollup_rows)


def month_end_usage(usage: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Aggregate the latest validly named file per deployment and month (``period_start``)."""
    files = with_snapshot(usage.select("file_name").distinct(), settings)
    latest_files = broadcast_if_small(
        files.where("snapshot_date IS NOT NULL")
        .groupBy("deployment", F.expr("trunc(snapshot_date, 'MM') AS period_start"))
        .agg(max_by("file_name", "snapshot_date").alias("file_name"))
    )
    return total_usage(
        usage.join(latest_files, "file_name"), ["period_start", "deployment"]
    )


def file_sizes(usage: DataFrame) -> DataFrame:
    """Count each file's rows, non-null customer IDs and occurrences of its most frequent ID.

    ``most_repeats`` is approximate and may miss a customer with less than 2% of the ``listings``.
    """
    top_customer = (
        "approx_top_k(customerid, 1, 100) FILTER (WHERE customerid IS NOT NULL)"
    )
    return usage.groupBy("file_name").agg(
        F.expr("count(*) AS row_count"),
        F.expr("count(customerid) AS listings"),
        F.expr(f"coalesce(get({top_customer}, 0).count, 0) AS most_repeats"),
    )


def irregular_files(
    usage: DataFrame, settings: Settings = DEFAULTS, *, weight: str = "1"
) -> DataFrame:
    """Return row counts for files whose names do not parse to a known deployment and valid date.

    For pre-aggregated input, set ``weight`` to the name of the row count column.
    """
    files = usage.groupBy("file_name").agg(total(weight).alias("row_count"))
    invalid_files = with_snapshot(files, settings).where("snapshot_date IS NULL")
    return invalid_files.select("file_name", "row_count")


def usage_quality_audit(usage: DataFrame) -> DataFrame:
    """Count the rows and cells each file's totals silently drop, double-count or treat as zero.

    A near miss is an excluded row that would match if ASCII case and surrounding spaces were
    ignored. Blank, malformed and negative cells are counted only in the measures of paying rows.
    """

    def lenient_match_sql(column: str, values: Sequence[str]) -> str:
        return rf"{column} RLIKE r'(?i)\A *+(?:{'|'.join(values)}) *+\z'"

    def count_cells_sql(predicate: str) -> str:
        return " + ".join(
            f"int(({predicate.format(name)}) IS TRUE)" for name in USAGE_MEASURES
        )

    near_miss = f"""({IS_LIVE} AND {in_list_sql("customer_type", COUNTED_TYPES)}) IS NOT TRUE
        AND {lenient_match_sql("customer_state", ACTIVE_STATES)}
        AND {lenient_match_sql("customer_type", COUNTED_TYPES)}"""
    is_paying = col("paying")
    parsed_measures = {
        f"{name}_number": when(is_paying, parse_decimal(name, MEASURE_TYPE))
        for name in USAGE_MEASURES
    }
    quality_checks = {
        "near_miss_rows": "int(near_miss)",
        "blank_cells": count_cells_sql("paying AND coalesce(trim({0}), '') = ''"),
        "junk_cells": count_cells_sql(
            "paying AND trim({0}) != '' AND {0}_number IS NULL"
        ),
        "negative_cells": count_cells_sql("{0}_number < 0"),
    }
    return (
        usage.withColumns({"paying": F.expr(IS_PAYING), "near_miss": F.expr(near_miss)})
        .withColumns(parsed_measures)
        .groupBy("file_name", "customerid")
        .agg(
            count("*").alias("listings"),
            *(total(expr).alias(name) for name, expr in quality_checks.items()),
        )
        .groupBy("file_name")
        .agg(
            total("listings").alias("row_count"),
            total("if(customerid IS NULL, listings, 0)").alias("no_id_rows"),
            total("if(customerid IS NULL, 0, listings - 1)").alias("repeated_rows"),
            *totals(*quality_checks),
        )
    )
