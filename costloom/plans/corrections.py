"""Apply late workbook corrections to an existing ledger."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from costloom.operators.ledger import (
    current_entries,
    figure_changes,
    find_invalid_entries,
)
from costloom.plans.monthly_close import close_month
from costloom.settings import DEFAULTS, Settings
from costloom.sources.filesystem import Folder
from costloom.sources.ledger import Ledger
from costloom.sources.stored import has_finished_write, load_table, save_table
from costloom.sources.tables import Tables
from costloom.sources.validation import InputError


def correct_and_close(
    spark: SparkSession,
    tables: Tables,
    ledger: Ledger,
    export: DataFrame,
    run_date: date,
    output_dir: str,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Sync a ledger with a full workbook ``export`` and rerun the previous month's close.

    Changes are detected by comparing content, so edited entries can keep their IDs. Afterwards the
    ledger contains exactly the exported entries, and the month's carried-forward values match those
    of a new ledger. Earlier closes are not restated. Returns the ``figure_changes`` for all
    periods, which are also saved to ``corrections/run=<n>/changes``.

    Each run first snapshots the current entries. An interrupted run resumes from that snapshot, so
    its change log is complete even if the ledger was already updated. An export with a duplicate ID
    or a missing key raises ``InputError`` before anything is written.
    """
    ledger.require()
    if invalid_entry := find_invalid_entries(export).first():
        raise InputError(
            f"entry {invalid_entry.entry_id} of the export {invalid_entry.problem}"
        )
    run_dir = _resolve_run_folder(Folder(spark, f"{output_dir}/corrections"))
    if not has_finished_write(spark, f"{run_dir}/before"):
        save_table(current_entries(ledger.read()), f"{run_dir}/before")
    corrected_tables = tables.replacing(ledger_entry=export)
    close_month(spark, corrected_tables, run_date, output_dir, settings, ledger=ledger)
    changes = figure_changes(
        load_table(spark, f"{run_dir}/before"), current_entries(ledger.read())
    )
    return save_table(changes, f"{run_dir}/changes")


def _resolve_run_folder(corrections: Folder) -> str:
    """Return the latest run's folder if its change log is incomplete, else the next run's."""
    last_run = max(
        (int(name.removeprefix("run=")) for name in corrections.glob("run=*")),
        default=1,
    )
    is_done = has_finished_write(
        corrections.spark, f"{corrections.path}/run={last_run:06d}/changes"
    )
    return f"{corrections.path}/run={last_run + is_done:06d}"
