"""Customer history derived from the weekly usage files.

The customer key is ``(deployment, customerid)``. The history has one row per customer and date, so
per-customer window partitions are bounded by the number of dates, even if files contain duplicates.
"""

from collections.abc import Mapping, Sequence
from datetime import date
from itertools import accumulate
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lag,
    lead,
    lit,
    struct,
    unix_date,
    when,
)

from costloom.catalog import USAGE_MEASURES
from costloom.functions.numbers import total
from costloom.operators.relational import literal_rows, values_at_max
from costloom.operators.skew import broadcast_if_small
from costloom.operators.usage import (
    COUNTED_TYPES,
    IS_LIVE,
    IS_PAYING,
    coerce_measures,
    with_snapshot,
)
from costloom.settings import DEFAULTS, Settings

CUSTOMER = ["deployment", "customerid"]
# Spark sorts fastest when the leading sort key has high cardinality.
BY_CUSTOMER = ["customerid", "deployment"]
LISTINGS_PER_TASK = 250_000
_STATUS = ["customer_state", "customer_type"]
_METERS = {
    "seat_days": "licensed_users",
    "active_user_days": "active_users",
    "used_gb_days": "used_storage_gb",
    "s3_gb_days": "s3_usage_gb",
}


def _customer_rows(usage: DataFrame, settings: Settings) -> DataFrame:
    """Return rows from regular snapshot files that have a customer ID."""
    snapshot_rows = with_snapshot(usage, settings)
    return snapshot_rows.where("customerid IS NOT NULL AND snapshot_date IS NOT NULL")


def _range_partition_by_file(df: DataFrame, sizes: Mapping[str, int]) -> DataFrame:
    """Range-partition rows evenly by file, splitting files across tasks by customer hash.

    ``repartitionByRange`` would need an extra scan to sample a distribution known from ``sizes``.
    """
    spark = df.sparkSession
    num_rows = sum(sizes.values())
    num_tasks = max(
        ceil(num_rows / LISTINGS_PER_TASK), spark.sparkContext.defaultParallelism
    )
    offsets = zip(sizes, accumulate(sizes.values(), initial=0))
    file_ranges = literal_rows(
        spark,
        (
            {"file_name": name, "start": offset, "size": sizes[name]}
            for name, offset in offsets
        ),
        "file_name string, start bigint, size bigint",
    )
    task = expr(
        f"int((start + pmod(xxhash64(customerid), size)) * {num_tasks} DIV {num_rows})"
    )
    assigned = df.join(broadcast(file_ranges), "file_name").withColumn("task", task)
    return assigned.repartitionById(num_tasks, "task")


def customer_history(
    usage: DataFrame,
    settings: Settings = DEFAULTS,
    *,
    details: Sequence[str] = (),
    sizes: Mapping[str, int] | None = None,
) -> DataFrame:
    """Deduplicate to one typed row per customer and snapshot date, keeping the last in the file.

    ``details`` lists extra columns to keep from that row. If ``sizes`` gives the row counts of all
    regular files that contain customers, the output is range-partitioned by file and can be
    written without another shuffle. A customer's duplicates within a file then all go to one task
    without map-side aggregation.
    """
    customer_rows = _customer_rows(usage, settings)
    group_keys = [*BY_CUSTOMER, "snapshot_date"]
    if sizes:
        customer_rows = _range_partition_by_file(customer_rows, sizes)
        group_keys = ["deployment", "snapshot_date", "customerid", "task"]
    agg_exprs = values_at_max("row_id", *_STATUS, *USAGE_MEASURES, *details)
    deduplicated = customer_rows.groupBy(*group_keys).agg(*agg_exprs)
    return coerce_measures(deduplicated).selectExpr(
        *CUSTOMER,
        "snapshot_date",
        *_STATUS,
        f"{IS_LIVE} AS is_live",
        *USAGE_MEASURES,
        *details,
    )


def meter_usage(history: DataFrame, end_date: date) -> DataFrame:
    """Compute monthly live days and day-weighted usage for live paid and evaluation customers.

    Each row is valid until its deployment's next snapshot, or ``end_date`` (exclusive) if there is
    none. Only the small snapshot calendar is exploded by month; rows are never exploded by day.
    """
    prior_history = history.where(col("snapshot_date") < end_date)
    deployment_window = Window.partitionBy("deployment").orderBy("snapshot_date")
    next_snapshot_date = lead("snapshot_date").over(deployment_window)
    months = "sequence(trunc(snapshot_date, 'MM'), date_sub(ends, 1), INTERVAL 1 MONTH)"
    days = "datediff(least(ends, add_months(usage_month, 1)), greatest(snapshot_date, usage_month))"
    calendar = (
        prior_history.select("deployment", "snapshot_date")
        .distinct()
        .withColumn("ends", coalesce(next_snapshot_date, lit(end_date)))
        .withColumn("usage_month", expr(f"explode({months})"))
        .withColumn("days", expr(days))
    )
    return (
        prior_history.where(col("is_live") & col("customer_type").isin(*COUNTED_TYPES))
        .join(broadcast_if_small(calendar), ["deployment", "snapshot_date"])
        .groupBy(*CUSTOMER, "usage_month", "customer_type")
        .agg(
            expr("int(sum(days)) AS live_days"),
            *(
                total(f"{measure} * days").alias(name)
                for name, measure in _METERS.items()
            ),
        )
    )


def latest_customers(usage: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return each customer's latest record with first and last seen dates. Supports streaming."""
    latest_record = F.max(struct("snapshot_date", "row_id", *_STATUS, *USAGE_MEASURES))
    customers = (
        _customer_rows(usage, settings)
        .groupBy(*CUSTOMER)
        .agg(F.min("snapshot_date").alias("first_seen"), latest_record.alias("newest"))
        .select(*CUSTOMER, "first_seen", "newest.*")
    )
    return coerce_measures(
        customers.withColumnRenamed("snapshot_date", "last_seen").drop("row_id")
    )


def customer_movements(history: DataFrame) -> DataFrame:
    """Compute changes in paying customers and seats between a deployment's consecutive snapshots.

    Each row is paired with the customer's previous row using ``lag``, then aggregated by that pair
    of dates. Whether the earlier date is the deployment's previous snapshot is checked on the
    small aggregated result, which avoids a calendar join or self-join on the history.
    """
    customer_window = Window.partitionBy(*BY_CUSTOMER).orderBy("snapshot_date")
    transitions = (
        history.withColumn("seats", expr(f"if({IS_PAYING}, licensed_users, NULL)"))
        .withColumn("seats_then", lag("seats").over(customer_window))
        .withColumn("date_then", lag("snapshot_date").over(customer_window))
        .groupBy(
            "deployment",
            "snapshot_date",
            expr(
                "if(seats IS NULL OR seats_then IS NULL, NULL, date_then) AS paying_since"
            ),
        )
        .agg(
            count("seats").alias("payers"),
            total("seats").alias("seats"),
            total("seats_then").alias("seats_then"),
        )
    )
    deployment_window = Window.partitionBy("deployment").orderBy(
        unix_date("snapshot_date")
    )
    preceding = deployment_window.rangeBetween(Window.unboundedPreceding, -1)
    # Reserve one digit of precision so that the subtractions below keep a scale of 6.
    seat_type = "decimal(37,6)"
    snapshots = (
        transitions.withColumn("previous_date", F.max("snapshot_date").over(preceding))
        .withColumn("stayed", expr("paying_since = previous_date"))
        .groupBy("deployment", "snapshot_date", "previous_date")
        .agg(
            total("payers").alias("payers"),
            total("if(stayed, payers, 0)").alias("kept"),
            total("seats").cast(seat_type).alias("closing"),
            total("if(stayed, seats, 0)").cast(seat_type).alias("kept_now"),
            total("if(stayed, seats_then, 0)").cast(seat_type).alias("kept_then"),
        )
    )
    return (
        snapshots.withColumn("payers_then", lag("payers").over(deployment_window))
        .withColumn("opening", lag("closing").over(deployment_window))
        .where("previous_date IS NOT NULL")
        .selectExpr(
            "deployment",
            "snapshot_date",
            "previous_date",
            "payers - kept AS gained",
            "payers_then - kept AS lost",
            "kept",
            "CAST(opening AS decimal(38,6)) AS opening_seats",
            "closing - kept_now AS gained_seats",
            "opening - kept_then AS lost_seats",
            "kept_now - kept_then AS resized_seats",
            "CAST(closing AS decimal(38,6)) AS closing_seats",
        )
    )


def build_state_intervals(history: DataFrame) -> DataFrame:
    """Collapse each customer's consecutive snapshots with the same state and type into intervals.

    Intervals keep their ``snapshot_dates`` so that ``merge_state_intervals`` can split them for
    late-arriving files.
    """
    return _merge_adjacent_runs(_single_day_runs(history))


def merge_state_intervals(intervals: DataFrame, history: DataFrame) -> DataFrame:
    """Upsert the snapshots in ``history`` and return the intervals of the affected deployments.

    Previously merged snapshots are replaced. Intervals that ended before the earliest incoming
    snapshot stay intact; only later ones are exploded into individual dates.
    """
    incoming_dates = broadcast_if_small(
        history.select("deployment", "snapshot_date")
        .distinct()
        .groupBy("deployment")
        .agg(collect_list("snapshot_date").alias("arriving"))
    )
    runs_sql = """explode(if(
        last_seen < array_min(arriving),
        array(snapshot_dates),
        transform(array_except(snapshot_dates, arriving), day -> array(day))
    )) AS snapshot_dates"""
    existing = intervals.join(incoming_dates, "deployment").selectExpr(
        *CUSTOMER, *_STATUS, runs_sql
    )
    return _merge_adjacent_runs(existing.unionByName(_single_day_runs(history)))


def _single_day_runs(history: DataFrame) -> DataFrame:
    return history.selectExpr(
        *CUSTOMER, *_STATUS, "array(snapshot_date) AS snapshot_dates"
    )


def _merge_adjacent_runs(runs: DataFrame) -> DataFrame:
    """Merge adjacent runs with the same status into intervals, using one shuffle by customer."""
    customer_window = Window.partitionBy(*BY_CUSTOMER).orderBy("run_start")
    status = struct(*_STATUS)
    status_changed = ~status.eqNullSafe(lag(status).over(customer_window))
    next_start = lead("valid_from").over(
        Window.partitionBy(*BY_CUSTOMER).orderBy("valid_from")
    )
    return (
        runs.withColumn("run_start", array_min("snapshot_dates"))
        .withColumn("spell_start", when(status_changed, col("run_start")))
        .withColumn("valid_from", F.max("spell_start").over(customer_window))
        .groupBy(*CUSTOMER, "valid_from", *_STATUS)
        .agg(
            expr("sort_array(flatten(collect_list(snapshot_dates))) AS snapshot_dates")
        )
        .select(
            *CUSTOMER,
            "valid_from",
            next_start.alias("valid_to"),
            expr("array_max(snapshot_dates) AS last_seen"),
            *_STATUS,
            expr("bigint(size(snapshot_dates)) AS snapshot_count"),
            "snapshot_dates",
        )
    )


def eval_conversion_cohorts(history: DataFrame) -> DataFrame:
    """Compute evaluation-to-paid conversion, cohorted by the month customers were first seen.

    The median days to convert comes from a histogram, so cohorts are never collected in memory.
    """
    trials = (
        history.groupBy(*CUSTOMER)
        .agg(
            F.min("snapshot_date").alias("first_seen"),
            expr("min_by(customer_type <=> 'Eval', snapshot_date) AS is_trial"),
            expr(f"min(if({IS_PAYING}, snapshot_date, NULL)) AS first_paid"),
        )
        .where("is_trial")
        .selectExpr(
            "deployment",
            "trunc(first_seen, 'MM') AS cohort_month",
            "datediff(first_paid, first_seen) AS wait",
        )
    )
    cohort_window = Window.partitionBy("deployment", "cohort_month")
    return (
        trials.groupBy("deployment", "cohort_month", "wait")
        .agg(count("*").alias("trials"), count("wait").alias("converted"))
        .withColumn("so_far", F.sum("converted").over(cohort_window.orderBy("wait")))
        .withColumn("in_all", F.sum("converted").over(cohort_window))
        .groupBy("deployment", "cohort_month")
        .agg(
            F.sum("trials").alias("trials"),
            F.sum("converted").alias("converted"),
            expr("sum(converted) / sum(trials) AS conversion_rate"),
            expr("min(if(2 * so_far >= in_all, wait, NULL)) AS median_days"),
        )
    )
