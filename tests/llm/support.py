"""Small test corpora and pure Python reference implementations of the operators."""

import random
import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from fractions import Fraction
from itertools import combinations

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from costloom.llm.bpe import SPLIT_PATTERN, Vocabulary
from tests.support import get_data_folder


def documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Sequence | None = None,
    **columns: list,
) -> DataFrame:
    """Build a DataFrame of ``doc_id`` and ``text``. IDs default to a sequence starting at 0."""
    ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    extra_columns = {
        name: pa.array(values, pa.string()) for name, values in columns.items()
    }
    return spark.createDataFrame(
        pa.table({"doc_id": ids, "text": pa.array(texts, pa.string()), **extra_columns})
    )


def records(df: DataFrame, *order_by: str) -> list[dict]:
    """Collect the rows as dictionaries, sorted by the given columns with nulls last."""
    table = df.toArrow()
    return (
        table.sort_by([(name, "ascending") for name in order_by]) if order_by else table
    ).to_pylist()


def load_sample_rows(size: str, table: str) -> list[dict]:
    """Load a sample table as a list of dictionaries."""
    return pq.read_table(f"{get_data_folder(size)}/{table}.parquet").to_pylist()


def run_sample_sql(statement: str, size: str, table: str) -> pa.Table:
    """Run a DuckDB statement over one of the sample tables."""
    with duckdb.connect(config={"temp_directory": ""}) as connection:
        connection.read_parquet(f"{get_data_folder(size)}/{table}.parquet").create_view(
            table
        )
        return connection.sql(statement).to_arrow_table()


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def generate_text(seed: int, num_words: int) -> str:
    """Generate synthetic sentences totaling ``num_words`` words."""
    rng = random.Random(seed)
    syllables = "ba de fi go lu ma ne or pi ra su ta ve wo an el in ké".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return " ".join(
        word + "." * (i % 9 == 8 or i == num_words - 1) for i, word in enumerate(words)
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def find_repeated_spans(
    texts: Sequence[str | None], length: int
) -> list[list[tuple[int, int]]]:
    """Find each text's byte ranges covered by repeated windows, using a brute-force count."""
    encoded = [(text or "").encode() for text in texts]
    windows = [
        [raw[offset : offset + length] for offset in range(len(raw) - length + 1)]
        for raw in encoded
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    result = []
    for doc_windows in windows:
        spans = []
        for offset in (
            offset for offset, window in enumerate(doc_windows) if counts[window] > 1
        ):
            start = spans.pop()[0] if spans and offset <= spans[-1][1] else offset
            spans.append((start, offset + length))
        result.append(spans)
    return result


def get_shingles(text: str | None, width: int) -> frozenset:
    words = words_of(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    starts = range(max(1, len(words) - width + 1)) if words else []
    return frozenset(tuple(words[start : start + width]) for start in starts)


def find_similar_pairs(
    sets: Sequence[frozenset], threshold: str
) -> set[tuple[int, int]]:
    """Find the index pairs with Jaccard similarity of at least ``threshold`` by brute force."""
    min_similarity = Fraction(threshold)
    return {
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(sets), 2)
        if (overlap := len(left & right))
        and overlap >= min_similarity * (len(left) + len(right) - overlap)
    }


def find_connected_components(num_nodes: int, edges: set[tuple[int, int]]) -> list[int]:
    """Label each node with the smallest node ID in its connected component."""
    neighbors = defaultdict(set)
    labels = [None] * num_nodes
    for src, dst in edges:
        neighbors[src].add(dst)
        neighbors[dst].add(src)
    for start in range(num_nodes):
        stack = [start]
        while stack:
            if labels[node := stack.pop()] is None:
                labels[node] = start
                stack.extend(neighbors[node])
    return labels


def build_tiktoken_encoding(vocabulary: Vocabulary) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
