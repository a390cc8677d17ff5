"""Assemble CSV lines into records in parallel, regardless of file size.

Quoted fields may contain line breaks, so parsing a line depends on whether it starts inside
quotes. Each line preserves that state, toggles it, or resets it to a fixed value, and so does any
run of consecutive lines. Each task evaluates its runs for both initial states at once. Only
per-run summaries are shuffled, and a short pass over each file's summaries resolves the state.
"""

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Observation, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_and,
    coalesce,
    col,
    count_if,
    expr,
    last,
    lit,
    when,
    xxhash64,
)

from costloom.functions.csv_text import quotes_are_closed
from costloom.operators.relational import values_at_max
from costloom.session import materialize

# Pickle this module by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LINES_PER_RUN = 50_000

# Writes rows in a single pass and returns a scan of the non-null ``pending`` values.
Sink = Callable[[DataFrame], DataFrame]

_RUN = ["file_name", "split_start", "run"]
_IS_FILLED = r"line NOT IN ('', '\r')"
_WITHOUT_RETURN = r"if(endswith(line, '\r'), left(line, len(line) - 1), line)"


class SplitFiles(NamedTuple):
    """Per-file metadata and records produced by splitting CSV files."""

    # ``file_name``, ``record_count``, ``is_utf8`` and ``is_closed`` for each non-empty file.
    files: DataFrame
    # ``file_name``, zero-based ``record_no`` and ``record`` for UTF-8 files with no unclosed quote.
    records: DataFrame


@dataclass
class _ParserState:
    """Quote state and cumulative record count of a run, for one initial state."""

    is_quoted: bool
    records: int = 0

    def advance(
        self, from_outside: np.ndarray, from_inside: np.ndarray, is_nonempty: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume lines and return each line's initial quote state and cumulative record count."""
        is_toggled = np.logical_xor.accumulate(from_outside & ~from_inside)
        is_reset = from_outside == from_inside
        base_states = np.append(self.is_quoted, (from_outside ^ is_toggled)[is_reset])
        states = np.append(
            self.is_quoted, base_states[np.cumsum(is_reset)] ^ is_toggled
        )
        record_counts = self.records + np.cumsum(~states[:-1] & is_nonempty)
        self.is_quoted, self.records = states[-1], record_counts[-1]
        return states[:-1], record_counts


def split_files(lines: DataFrame) -> SplitFiles:
    """Assemble ``read_lines`` output into records, skipping empty lines between records."""
    transitions, runs = _walk(_with_quote_transitions(lines))
    files = runs.select("file_name", "record_count", "is_utf8", "is_closed").distinct()
    records = _assemble_records(transitions, runs.where("is_utf8 AND is_closed"))
    return SplitFiles(files, records.drop("is_cut_off"))


def unordered_records(lines: DataFrame, sink: Sink | None = None) -> DataFrame:
    """Return each ``record`` in ``read_lines`` output with its ``file_name`` and ``is_header``.

    Files are read once. Most lines with a quoted field end outside quotes for either initial
    state, after which the task can identify single-line records locally. Only earlier lines and
    lines of multiline records are shuffled, then parsed as in ``split_files``.

    From an unclosed quote to the end of its file, each line is returned separately and flagged
    ``is_cut_off``.

    Passing a ``sink`` avoids materializing a temporary copy of all lines. It receives complete
    records as they are read and the remaining lines as ``pending`` rows. Only records assembled
    from the pending lines are then returned.
    """
    record_cols = [
        "file_name",
        f"{_WITHOUT_RETURN} AS record",
        "false AS is_cut_off",
        "is_header",
    ]
    observation = Observation()
    transitions = _with_quote_transitions(lines).withColumn(
        "place", _classify_in_split()
    )
    transitions = transitions.select("*", "place.*").drop("place")
    transitions = transitions.observe(observation, expr("count_if(from_outside) AS n"))
    if sink:
        sink_rows = (
            transitions.where(f"NOT is_whole OR {_IS_FILLED}")
            .selectExpr(*record_cols, "if(is_whole, NULL, struct(*)) AS pending")
            .withColumn("record", expr("if(pending IS NULL, record, NULL)"))
        )
        transitions = sink(sink_rows).select("pending.*")
    else:
        transitions = materialize(transitions, "csv-lines")
    is_complete = col("is_whole") if observation.get["n"] else lit(True)
    records = transitions.where(is_complete).where(_IS_FILLED).selectExpr(*record_cols)
    if not observation.get["n"]:
        return records
    # Removing complete records does not affect how the remaining lines are parsed.
    pending = (
        transitions.where(~is_complete)
        .repartition(*_RUN)
        .sortWithinPartitions(*_RUN, "line_id")
    )
    assembled = _assemble_records(*_walk(pending))
    return records.union(
        assembled.drop("record_no").withColumn("is_header", lit(False))
    )


def _with_quote_transitions(lines: DataFrame) -> DataFrame:
    """Add each line's run number and whether it ends inside quotes for each initial state."""
    has_quote = expr("""contains(line, '"')""")
    return lines.withColumns(
        {
            "run": expr(f"line_id DIV {LINES_PER_RUN}"),
            "from_outside": has_quote & ~quotes_are_closed("line"),
            "from_inside": ~has_quote | ~quotes_are_closed("""concat('"', line)"""),
        }
    )


def _classify_in_split() -> Column:
    """Flag lines known to be complete records or headers, given earlier lines in the split.

    A Spark window would require a shuffle, so a few flags per line are scanned in NumPy instead.
    """

    @arrow_udf("is_whole boolean, is_header boolean")
    def classify_lines(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        prev_split, prev_max = 0, np.full(4, -1)
        for batch in batches:
            ids, splits, is_first_split, *flags = map(np.array, batch)
            is_split_start = splits != np.append(prev_split, splits[:-1])
            flagged_ids = np.where(
                np.column_stack([is_split_start, *flags]), ids[:, None], -1
            )
            cummax = np.maximum.accumulate(np.vstack([prev_max, flagged_ids]))
            start_id, (last_open, last_close, last_nonempty) = (
                cummax[1:, 0],
                cummax[:-1, 1:].T,
            )
            starts_unquoted = np.where(
                np.maximum(last_open, last_close) < start_id,
                is_first_split,
                last_close > last_open,
            )
            is_header = is_first_split & (last_nonempty < start_id)
            is_complete = is_header | starts_unquoted & ~flags[0]
            yield pa.StructArray.from_arrays(
                [is_complete, is_header], ["is_whole", "is_header"]
            )
            prev_split, prev_max = splits[-1], cummax[-1]

    position_exprs = ["line_id", "xxhash64(file_name, split_start)", "split_start = 0"]
    flag_exprs = ["from_outside", "NOT (from_outside OR from_inside)", _IS_FILLED]
    return classify_lines.asNondeterministic()(
        *map(expr, [*position_exprs, *flag_exprs])
    )


def _walk(steps: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Materialize each line's parser state for both initial states, and the run summaries.

    The lines of each run must be contiguous and in file order.
    """
    steps = steps.withColumn("states", _states_in_run())
    steps = materialize(steps.select("*", "states.*").drop("states"), "csv-lines")
    return steps, materialize(_summarize_runs(steps), "csv-runs")


def _states_in_run() -> Column:
    """Compute both ``_ParserState`` values per line. Only flags leave the JVM, not line text."""
    schema = {
        "quoted_outside": "boolean",
        "records_outside": "long",
        "quoted_inside": "boolean",
        "records_inside": "long",
    }

    @arrow_udf(", ".join(map(" ".join, schema.items())))
    def compute_states(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        prev_run = None
        for batch in batches:
            runs, *flags = map(np.array, batch)
            chunks = []
            boundaries = np.flatnonzero(runs[1:] != runs[:-1]) + 1
            for start, end in pairwise([0, *boundaries, len(runs)]):
                if runs[start] != prev_run:
                    prev_run = runs[start]
                    outside = _ParserState(False)
                    inside = _ParserState(True)
                run_flags = [flag[start:end] for flag in flags]
                chunks.append(
                    (*outside.advance(*run_flags), *inside.advance(*run_flags))
                )
            yield pa.StructArray.from_arrays(
                list(map(np.concatenate, zip(*chunks))), list(schema)
            )

    flag_cols = map(expr, ["from_outside", "from_inside", _IS_FILLED])
    return compute_states.asNondeterministic()(xxhash64(*_RUN), *flag_cols)


def _starts_in_quotes(window: WindowSpec) -> Column:
    """Return whether each run starts inside quotes, from the last reset and subsequent toggles."""
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    is_toggled = (
        count_if(expr("from_outside AND NOT from_inside")).over(preceding) % 2 == 1
    )
    base_state = when(
        expr("from_outside = from_inside"), col("from_outside") != is_toggled
    )
    return coalesce(last(base_state, True).over(preceding), lit(False)) != is_toggled


def _summarize_runs(steps: DataFrame) -> DataFrame:
    """Compute each run's initial quote state and record offset, plus file-level metadata."""
    end_states = steps.withColumns(
        {
            f"from_{state}": expr(f"if(quoted_{state}, from_inside, from_outside)")
            for state in ("outside", "inside")
        }
    )
    last_line_aggs = values_at_max(
        "line_id", "from_outside", "from_inside", "records_outside", "records_inside"
    )
    file_window = Window.partitionBy("file_name").orderBy("split_start", "run")
    full_window = file_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ends_unquoted = expr("NOT if(run_quoted, from_inside, from_outside)")
    return (
        end_states.groupBy(*_RUN)
        .agg(*last_line_aggs, expr("bool_and(is_valid_utf8(line)) AS is_utf8"))
        .withColumn("run_quoted", _starts_in_quotes(file_window))
        .withColumn("records", expr("if(run_quoted, records_inside, records_outside)"))
        .select(
            *_RUN,
            "run_quoted",
            (F.sum("records").over(file_window) - col("records")).alias(
                "records_before"
            ),
            F.sum("records").over(full_window).alias("record_count"),
            bool_and("is_utf8").over(full_window).alias("is_utf8"),
            last(ends_unquoted).over(full_window).alias("is_closed"),
        )
    )


def _assemble_records(steps: DataFrame, runs: DataFrame) -> DataFrame:
    """Number the records in ``runs``, shuffling only multiline records to concatenate them."""
    run_metadata = runs.select(
        *_RUN, "run_quoted", "records_before", "record_count", "is_closed"
    )
    record_no_sql = (
        "records_before + if(run_quoted, records_inside, records_outside) - 1"
    )
    fragments = (
        steps.join(run_metadata, _RUN)
        .withColumn("continues", expr("if(run_quoted, quoted_inside, quoted_outside)"))
        .withColumn("goes_on", expr("if(continues, from_inside, from_outside)"))
        .withColumn(
            "is_cut_off", expr(f"NOT is_closed AND {record_no_sql} = record_count - 1")
        )
        .selectExpr(
            "file_name",
            f"{record_no_sql} AS record_no",
            f"if(goes_on AND NOT is_cut_off, line, {_WITHOUT_RETURN}) AS record",
            "is_cut_off",
            "(continues OR goes_on) AND NOT is_cut_off AS is_part",
            "struct(split_start, line_id) AS place",
        )
    )
    concat_sql = r"array_join(sort_array(collect_list(struct(place, record))).record, '\n') AS record"
    multiline = (
        fragments.where("is_part")
        .groupBy("file_name", "record_no")
        .agg(expr(concat_sql))
    )
    multiline = multiline.withColumn("is_cut_off", lit(False))
    return (
        fragments.where("NOT is_part AND record != ''")
        .select(*multiline.columns)
        .union(multiline)
    )
