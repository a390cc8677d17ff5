"""Jobs that save audit and analysis results for manual review."""

from pyspark.sql import DataFrame

from costloom.models.segments import segment_tenants
from costloom.operators.audits import referential_failures, referential_summary
from costloom.operators.footprint import storage_footprint
from costloom.operators.ledger import deduplicate_reruns, superseded_entries
from costloom.sources.stored import save_table
from costloom.sources.tables import Tables


def audit_references(tables: Tables, output: str) -> DataFrame:
    """Save all orphaned, mismatched or duplicate rows and return counts by shard and check."""
    failures = save_table(
        referential_failures(tables), f"{output}/referential_failures"
    )
    return referential_summary(tables, failures)


def clean_ledger(entries: DataFrame, output: str) -> DataFrame:
    """Save the deduplicated ledger and its superseded entries as separate tables.

    Returns the deduplicated ledger. The input is not modified.
    """
    deduplicated = save_table(deduplicate_reruns(entries), f"{output}/cleaned_ledger")
    save_table(
        superseded_entries(entries, deduplicated), f"{output}/superseded_entries"
    )
    return deduplicated


def publish_segments(tables: Tables, output: str, num_segments: int = 6) -> DataFrame:
    """Save each segment's centroid and size, and return the customers' segment assignments."""
    segmentation = segment_tenants(storage_footprint(tables), num_segments)
    save_table(segmentation.centers, f"{output}/segment_centers")
    return segmentation.members
