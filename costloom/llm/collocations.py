"""Collocation mining: find phrases that occur far more often than their subphrases predict."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, lit, pmod, xxhash64

from costloom.llm.prefix_free import PhraseCounter
from costloom.llm.steps import keep, workspace
from costloom.operators.relational import top_per_group
from costloom.operators.skew import lookup_join

# Merge fan-in: each ranking round combines about this many partial top-k lists into one.
_LISTS_PER_MERGE = 16


def mine_collocations(
    docs: DataFrame,
    *,
    min_count: int = 100,
    max_words: int = 5,
    absorbed_percent: int = 100,
    top: int = 2000,
    chunk_words: int = 24,
    lang_col: str = "lang",
    text_col: str = "text",
) -> DataFrame:
    """Return the ``top`` phrases of 2 to ``max_words`` words per language, by minimum split score.

    Only ASCII letters are lowercased. Words are split on spaces and tabs, and phrases never span a
    line break or any of ``.,;:!?``. A phrase is a candidate if it occurs ``a >= min_count`` times,
    including overlaps, among the ``n`` words of its language. Each split into a prefix and a suffix
    with counts ``l`` and ``r`` has the exact score ``floor(1000 * a * n / (l * r))``. The minimum
    score is used, with ties going to the earliest split. A candidate is dropped if a longer one
    contains it and occurs at least ``absorbed_percent`` percent as often.

    The output columns are ``lang``, ``rank`` (1-based), ``phrase``, ``a``, ``l``, ``r``, ``n`` and
    ``score``. Score ties are broken by descending count, then by the phrase's UTF-8 bytes.

    A null language is treated as 'und' and a null text as empty. Texts are never truncated and rows
    are not deduplicated. Other columns are ignored, and empty input produces empty output.
    ``chunk_words`` only tunes parsing and does not affect the result.
    """
    if max_words < 2 or min(min_count, top, chunk_words) < 1:
        raise ValueError(
            "a phrase needs two words, and counts and sizes must be positive"
        )
    texts = docs.select(
        coalesce(col(lang_col).cast("string"), lit("und")).alias("lang"),
        coalesce(text_col, lit("")).alias("text"),
    )
    with workspace(docs.sparkSession, "collocations") as materialize:
        counts = materialize(
            PhraseCounter(max_words, min_count, chunk_words).frequent_phrases(texts)
        )
        subphrases = materialize(_join_subphrase_counts(counts))
        subsumed = subphrases.where(
            f"length > 1 AND 100 * {_cast_decimal_sql('a')} >= {absorbed_percent:d} * {_cast_decimal_sql('count')}"
        ).selectExpr("lang", "part AS phrase")
        scored = _find_min_score_splits(subphrases, max_words).join(
            subsumed, ["lang", "phrase"], "anti"
        )
        ranked = _top_k_per_language(scored, top, counts.count()).selectExpr(
            "lang", "bigint(place) AS rank", "phrase", "a", "l", "r", "n", "score"
        )
        return keep(ranked, "collocations")


def link_score_sql(a: str, n: str, left: str, right: str) -> str:
    """Build SQL for ``floor(1000 * a * n / (left * right))``, exact for up to 10^17 words."""
    return f"(1000 * {_cast_decimal_sql(a)} * {_cast_decimal_sql(n)}) DIV ({_cast_decimal_sql(left)} * {_cast_decimal_sql(right)})"


def _cast_decimal_sql(count: str) -> str:
    return f"CAST({count} AS decimal(17,0))"


def _join_subphrase_counts(counts: DataFrame) -> DataFrame:
    """Join each candidate to the ``count`` of every shorter subphrase, including the empty one.

    A subphrase (``part``) is at least as frequent as its candidate, so it is always in ``counts``.
    """
    offsets_sql = "sequence(0, if(length = 0, 0, size(words) - length))"
    subphrases = (
        counts.selectExpr("lang", "phrase", "count AS a", "split(phrase, ' ') AS words")
        .where("size(words) > 1")
        .withColumn("length", expr("explode(sequence(0, size(words) - 1))"))
        .withColumn("skip", expr(f"explode({offsets_sql})"))
        .selectExpr(
            *("lang", "phrase", "a", "skip", "length"),
            "skip + length = size(words) AS is_end",
            "array_join(slice(words, skip + 1, length), ' ') AS part",
        )
    )
    subphrase_counts = counts.withColumnRenamed("phrase", "part")
    return lookup_join(
        subphrases, subphrase_counts, ["lang", "part"], spread_by=["phrase"]
    )


def _find_min_score_splits(parts: DataFrame, max_words: int) -> DataFrame:
    """Return each candidate with ``n`` and its lowest-scoring split's ``l``, ``r``, ``score``."""
    count_filters, split_exprs = {"n": "length = 0"}, []
    for pos in range(1, max_words):
        count_filters |= {
            f"l{pos}": f"skip = 0 AND length = {pos}",
            f"r{pos}": f"skip = {pos} AND is_end",
        }
        score_sql = link_score_sql("a", "n", f"l{pos}", f"r{pos}")
        split_sql = (
            f"struct({score_sql} AS score, {pos} AS cut, l{pos} AS l, r{pos} AS r)"
        )
        split_exprs.append(f"if(l{pos} IS NULL, NULL, {split_sql})")
    return (
        parts.groupBy("lang", "phrase")
        .agg(
            F.max("a").alias("a"),
            *(
                expr(f"max(if({condition}, count, NULL)) AS {name}")
                for name, condition in count_filters.items()
            ),
        )
        .withColumn("weakest", expr(f"array_min(array({', '.join(split_exprs)}))"))
        .select("lang", "phrase", "a", "n", "weakest.*")
    )


def _top_k_per_language(scored: DataFrame, top: int, max_rows: int) -> DataFrame:
    """Return the ``top`` rows per language.

    Partial top-k lists are merged in rounds so that no task has to rank an entire language.
    """
    order_by = [desc("score"), desc("a"), "phrase"]
    while (num_buckets := ceil(max_rows / (_LISTS_PER_MERGE * top))) > 1:
        bucketed = scored.withColumn("list", pmod(xxhash64("phrase"), lit(num_buckets)))
        scored = top_per_group(bucketed, ["lang", "list"], order_by, top)
        max_rows = num_buckets * top
    return top_per_group(scored, ["lang"], order_by, top)
