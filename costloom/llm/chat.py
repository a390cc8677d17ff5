"""Format chats into bounded-length training windows using only built-in Spark functions.

System, user and assistant turns are rendered as ``<s>[SYS]...[/SYS][INST]...[/INST][ANS]...</s>``;
any other role is rendered as ``[ROLE]name[/ROLE]...</s>``. Control strings inside a text, including
any that already look escaped, are escaped by inserting a backslash after the opening bracket.
Removing one backslash restores the original text exactly.

Long conversations are split into *segments* by cumulative token count. A window belongs to the
segment it starts in, and its start depends on all preceding windows. Each segment therefore
computes an exit point for every possible entry turn, and these jumps are then chained together.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    lag,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    row_number,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from costloom.llm.steps import keep, workspace

_BEGIN, _END = "<s>", "</s>"
_ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANS]", _END),
}
_MARKER_TOKENS = 2

_CONTROL_BRACKET = r"(<(?=\\*+/?s>)|\[(?=\\*+/?(?:SYS|INST|ANS|ROLE)\]))"
_TURN_PATTERN = r"(?s)(\[SYS\]|\[INST\]|\[ANS\]|\[ROLE\].*?\[/ROLE\])(.*?)(?:\[/SYS\]|\[/INST\]|</s>)"

# Turns are indexed in buckets of this many turn numbers to spread long conversations across tasks.
_NUMBERING_BUCKET_SIZE = 1024


def escape(text: Column) -> Column:
    """Escape all control strings in the text."""
    return regexp_replace(text, _CONTROL_BRACKET, r"$1\\")


def unescape(text: Column) -> Column:
    """Reverse ``escape`` to restore the original text."""
    return regexp_replace(text, _CONTROL_BRACKET + r"\\", "$1")


def format_chats(
    turns: DataFrame,
    *,
    budget: int = 1024,
    history_turns: int = 2,
    history_tokens: int = 256,
    segment_budgets: int = 16,
    tokens: Column | None = None,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Split each conversation at turn boundaries into windows of at most ``budget`` tokens.

    Every window starts with the system turn, if the conversation begins with one. It then repeats
    up to ``history_turns`` turns totaling at most ``history_tokens``, and adds as many new turns as
    fit. ``tokens`` gives each row's token count and defaults to counting words and punctuation.
    Each intermediate row holds about ``segment_budgets * budget`` tokens of one conversation;
    ``segment_budgets`` does not affect the output.

    Returns the id, ``first_turn`` (0-based index of the first new turn), the ``n_repeated`` and
    ``n_new`` turn counts, ``n_tokens``, ``over_budget``, the formatted ``text``, and ``loss_spans``:
    the character ranges (0-based, ``stop`` exclusive) of the new assistant texts, so each is a
    training target exactly once.

    A turn that exceeds the budget is never truncated; its window is flagged ``over_budget``. Null
    texts and roles are treated as empty, null turn numbers sort last, and ties are broken by role
    and text. Duplicate rows are separate turns. Rows with a null id form one conversation. Other
    columns are ignored, and empty input produces no windows.
    """
    if min(budget, segment_budgets) < 1 or min(history_turns, history_tokens) < 0:
        raise ValueError(
            "budget and segments must be positive, and the history not negative"
        )
    if tokens is None:
        tokens = regexp_count(col(text_col), lit(r"(?U)\w+|[^\w\s]"))
    normalized_turns = turns.select(
        struct(col(id_col).alias("id")).alias("chat"),
        col(turn_col).cast("long").alias("turn"),
        coalesce(role_col, lit("")).alias("role"),
        coalesce(text_col, lit("")).alias("text"),
        (coalesce(tokens, lit(0)).cast("long") + _MARKER_TOKENS).alias("tokens"),
    )
    splitter = _WindowSplitter(
        budget, history_turns, min(history_tokens, budget), budget * segment_budgets
    )
    segments = keep(
        splitter.segments(_add_turn_offsets(normalized_turns)), "chat", wide=True
    )
    windows = _render_windows(splitter.windows(splitter.entered(segments)))
    return windows.select(
        col("chat.id").alias(id_col),
        *("first_turn", "n_repeated", "n_new", "n_tokens"),
        (col("n_tokens") > budget).alias("over_budget"),
        *("text", "loss_spans"),
    )


def parse_turns(text: Column) -> Column:
    """Parse a formatted window into the ``role`` and unescaped ``text`` of each turn."""

    def parse_turn(marker: Column, body: Column) -> Column:
        standard_roles = (
            when(marker == role_markers[0], role)
            for role, role_markers in _ROLE_MARKERS.items()
        )
        custom_role = regexp_replace(marker, r"\[/?ROLE\]", "")
        role = coalesce(*standard_roles, unescape(custom_role))
        return struct(role.alias("role"), unescape(body).alias("text"))

    markers, bodies = (
        regexp_extract_all(text, lit(_TURN_PATTERN), group) for group in (1, 2)
    )
    return zip_with(markers, bodies, parse_turn)


def extract_loss_texts(text: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of each loss span in a window."""
    return transform(
        loss_spans,
        lambda span: unescape(
            substring(text, span["start"] + 1, span["stop"] - span["start"])
        ),
    )


def _add_turn_offsets(turns: DataFrame) -> DataFrame:
    """Add the 0-based turn index (``place``), token offsets (``before``, ``after``) and ``system``.

    The system turn appears in every window, so it is excluded from the cumulative token counts.
    """
    null_bucket = 2**63 - 1
    bucketed_turns = turns.withColumn(
        "range", expr(f"coalesce(turn DIV {_NUMBERING_BUCKET_SIZE}, {null_bucket})")
    )
    sort_cols = ["range", "turn", "role"]
    system_turns = (
        bucketed_turns.where("role = 'system'")
        .groupBy("chat")
        .agg(F.min(struct(*sort_cols, "text", "tokens")).alias("system"))
    )
    by_chat = Window.partitionBy("chat")
    bucket_offsets = (
        bucketed_turns.groupBy("chat", "range")
        .agg(
            count("*").alias("count"),
            F.sum("tokens").alias("total"),
            F.min(struct(*sort_cols)).alias("first"),
        )
        .join(system_turns, "chat", "left")
        .select(
            *("chat", "range"),
            (F.sum("count").over(by_chat.orderBy("range")) - col("count")).alias(
                "earlier_turns"
            ),
            (F.sum("total").over(by_chat.orderBy("range")) - col("total")).alias(
                "earlier_tokens"
            ),
            (count("*").over(by_chat) > 1).alias("spans_ranges"),
            when(F.min("first").over(by_chat)["role"] == "system", col("system")).alias(
                "system"
            ),
        )
    )
    by_bucket = Window.partitionBy("chat", "range").orderBy(
        "turn", "role", "text", "tokens"
    )
    cumulative_tokens = F.sum("tokens").over(
        by_bucket.rowsBetween(Window.unboundedPreceding, 0)
    )
    offset_cols = {
        "place": col("earlier_turns") + row_number().over(by_bucket) - 1,
        "after": expr("earlier_tokens - coalesce(system.tokens, 0)")
        + cumulative_tokens,
        "previous_tokens": lag("tokens").over(by_bucket),
    }
    indexed_turns = bucketed_turns.join(bucket_offsets, ["chat", "range"]).withColumns(
        offset_cols
    )
    return indexed_turns.withColumn("before", expr("greatest(after - tokens, 0)"))


def _render_turn(
    row: Column, turn_index: Column, start_offset: Column, end_offset: Column
) -> Column:
    """Build a turn struct with its index, token offsets, role markers and escaped text."""
    role = row["role"]
    opening = concat(lit("[ROLE]"), escape(role), lit("[/ROLE]"))
    closing = lit(_END)
    for name, markers in _ROLE_MARKERS.items():
        opening = when(role == name, markers[0]).otherwise(opening)
        closing = when(role == name, markers[1]).otherwise(closing)
    fields = {"place": turn_index, "before": start_offset, "after": end_offset}
    fields |= {"role": role, "tokens": row["tokens"]}
    fields |= {"opening": opening, "body": escape(row["text"]), "closing": closing}
    return struct(*(value.alias(name) for name, value in fields.items()))


@dataclass(frozen=True)
class _WindowSplitter:
    """Splits conversations into windows, working in segments of ``length`` tokens."""

    budget: int
    history_turns: int
    history_tokens: int
    length: int

    def segments(self, indexed_turns: DataFrame) -> DataFrame:
        """Collect the ``system`` turn and the ``turns`` that each segment's windows may include.

        Turns with an index in ``[own_from, own_to)`` start within the segment.
        """
        start_segment = f"before DIV {self.length}"
        min_segment = f"least({start_segment}, greatest(after - {self.budget}, 0) DIV {self.length})"
        max_segment = f"(before + {self.history_tokens}) DIV {self.length}"
        is_first_in_segment = (
            f"NOT {start_segment} <=> (before - previous_tokens) DIV {self.length}"
        )
        offset_cols = map(col, ("place", "before", "after"))
        system_turn = _render_turn(col("system"), *[expr("0L")] * 3)
        segment_turns = indexed_turns.select(
            *("chat", "range", "spans_ranges"),
            _render_turn(struct("role", "text", "tokens"), *offset_cols).alias("turn"),
            when(
                expr(f"system IS NOT NULL AND {is_first_in_segment}"), system_turn
            ).alias("system"),
            expr(f"explode(sequence({min_segment}, {max_segment})) AS segment"),
        )
        agg_exprs = [
            sort_array(collect_list("turn")).alias("turns"),
            F.max("system").alias("system"),
        ]
        # Including ``range`` in the grouping key avoids a shuffle for single-bucket conversations.
        single_bucket = (
            segment_turns.where("NOT spans_ranges")
            .groupBy("chat", "range", "segment")
            .agg(*agg_exprs)
        )
        multi_bucket = (
            segment_turns.where("spans_ranges")
            .groupBy("chat", "segment")
            .agg(*agg_exprs)
        )
        bounds = {
            name: expr(
                f"size(filter(turns.before, sum -> sum < {segment} * {self.length}))"
            )
            for name, segment in (("own_from", "segment"), ("own_to", "(segment + 1)"))
        }
        return single_bucket.drop("range").union(multi_bucket).withColumns(bounds)

    def entered(self, segments: DataFrame) -> DataFrame:
        """Return the segments where a window starts, with the first start index as ``entry``.

        Expects materialized segments. Pointer jumping doubles the jump length on each pass, so
        the number of passes is logarithmic in a conversation's segment count.
        """
        first_segments = segments.where("segment = 0").withColumn("entry", lit(0))
        segments = segments.where("own_from < own_to")
        if not (max_segment := segments.agg(F.max("segment")).first()[0]):
            return first_segments
        with workspace(segments.sparkSession, "chat") as materialize:
            jumps = materialize(self._jumps(segments))
            reached = jumps.where("origin.place = 0")
            for _ in range((max_segment - 1).bit_length()):
                next_jumps = jumps.toDF("chat", "target", "further")
                newly_reached, doubled_jumps = (
                    df.join(next_jumps, ["chat", "target"]).selectExpr(
                        "chat", "origin", "further AS target"
                    )
                    for df in (reached, jumps)
                )
                reached, jumps = materialize(reached.union(newly_reached)), materialize(
                    doubled_jumps
                )
            entry_points = keep(reached.select("chat", "target.*"), "chat")
        later_segments = segments.join(entry_points, ["chat", "segment"]).selectExpr(
            *segments.columns, "int(place - turns[0].place) AS entry"
        )
        return first_segments.union(later_segments.where("entry < own_to"))

    def windows(self, segments: DataFrame) -> DataFrame:
        """Return one row per window with its turns in ``shown``; the last ``n_new`` are new."""
        end_index = "coalesce(get(openings, n + 1).first, size(turns))"
        windows_expr = f"""inline(transform(
            filter(openings, this -> this.first < own_to),
            (this, n) -> named_struct(
                'first_turn', turns[this.first].place,
                'n_new', {end_index} - this.first,
                'shown', concat(
                    filter(array(system), turn -> turn.place < turns[this.since].place),
                    slice(turns, this.since + 1, {end_index} - this.since)))))"""
        return segments.withColumn("openings", self._openings()).selectExpr(
            "chat", windows_expr
        )

    def _jumps(self, segments: DataFrame) -> DataFrame:
        """Map each possible entry point (``origin``) to the next in a later segment (``target``)."""
        entry_indices = f"""explode(filter(sequence(own_from, own_to - 1), i -> i = own_from
            OR segment > 0 AND turns[i].before <= segment * {self.length} + {self.budget}))"""
        next_segment = f"last.after DIV {self.length}"
        exit_index = (
            "coalesce(get(filter(openings.first, i -> i >= own_to), 0), size(turns))"
        )
        return (
            segments.where(
                f"element_at(turns, -1).after >= (segment + 1) * {self.length}"
            )
            .withColumn("entry", expr(entry_indices))
            .withColumn("openings", self._openings())
            .withColumn("last", expr(f"turns[{exit_index} - 1]"))
            .selectExpr(
                "chat",
                "struct(segment, turns[entry].place AS place) AS origin",
                f"struct({next_segment} AS segment, last.place + 1 AS place) AS target",
            )
        )

    def _openings(self) -> Column:
        """Compute each window's ``first`` new turn and history start (``since``), from ``entry`` on."""
        available_tokens = f"({self.budget - 1} - coalesce(system.tokens, 0))"
        history_start = f"""array_min(filter(
            sequence(greatest(0, i - {self.history_turns}), i),
            j -> j = i OR NOT turns[j].place <=> system.place
                AND turns[i].before - turns[j].before <= {self.history_tokens}
                AND turns[i].after - turns[j].before <= {available_tokens}))"""
        return expr(
            f"""aggregate(
            sequence(entry, size(turns) - 1),
            cast(array() AS array<struct<since: int, first: int>>),
            (found, i) -> if(
                turns[i].after - get(turns, try_element_at(found, -1).since).before <= {available_tokens}
                    OR turns[i].place - 1 <=> system.place,
                found,
                array_append(found, named_struct('since', {history_start}, 'first', i))))"""
        )


def _render_windows(windows: DataFrame) -> DataFrame:
    """Render each window as text, with loss spans covering only the new assistant texts."""
    end_offsets = f"""aggregate(shown, array({len(_BEGIN)}), (ends, turn) -> array_append(
        ends, element_at(ends, -1) + length(concat(turn.opening, turn.body, turn.closing))))"""
    loss_spans = """filter(
        transform(shown, (turn, i) -> named_struct(
            'start', ends[i] + length(turn.opening), 'stop', ends[i + 1] - length(turn.closing))),
        (span, i) -> i >= size(shown) - n_new AND shown[i].role = 'assistant')"""
    rendered_turns = (
        "transform(shown, turn -> concat(turn.opening, turn.body, turn.closing))"
    )
    return windows.withColumn("ends", expr(end_offsets)).selectExpr(
        *("chat", "first_turn", "size(shown) - n_new AS n_repeated", "n_new"),
        "aggregate(shown, 1L, (total, turn) -> total + turn.tokens) AS n_tokens",
        f"concat('{_BEGIN}', array_join({rendered_turns}, '')) AS text",
        f"{loss_spans} AS loss_spans",
    )
