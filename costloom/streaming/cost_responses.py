"""Each account's latest monthly cost from a stream of billing service responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from costloom.operators.cost_responses import (
    last_fetched_first,
    latest_response_costs,
    unreadable_responses,
)
from costloom.settings import DEFAULTS, Settings
from costloom.sources.stored import KeyedTable
from costloom.streaming.runner import start


def response_costs_table(spark: SparkSession, output_path: str) -> KeyedTable:
    """Return the table of costs per account and month, each from its latest fetched response."""
    schema = {
        "linked_account": "string",
        "period_start": "date",
        "response_id": "bigint",
        "fetched_at": "timestamp",
        "group_count": "bigint",
        "total": "decimal(38,10)",
    }
    keys = ["linked_account", "period_start"]
    return KeyedTable(
        spark, f"{output_path}/response_costs", schema, keys, last_fetched_first()
    )


def unreadable_responses_table(spark: SparkSession, output_path: str) -> KeyedTable:
    """Return the table of responses that could not be parsed."""
    schema = {
        "response_id": "bigint",
        "linked_account": "string",
        "fetched_at": "timestamp",
        "reason": "string",
    }
    return KeyedTable(spark, f"{output_path}/broken_responses", schema, ["response_id"])


def track_response_costs(
    responses: DataFrame,
    output_path: str,
    settings: Settings = DEFAULTS,
    interval: str | None = None,
) -> StreamingQuery:
    """Stream updates to both tables. Ranking by fetch time, not arrival, needs no stream state."""
    costs_table = response_costs_table(responses.sparkSession, output_path)
    errors_table = unreadable_responses_table(responses.sparkSession, output_path)

    def upsert_batch(batch_df: DataFrame) -> None:
        costs_table.upsert(latest_response_costs(batch_df, settings))
        errors_table.upsert(unreadable_responses(batch_df))

    return start(responses, upsert_batch, output_path, "response_costs", interval)
