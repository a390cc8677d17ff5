"""Queries that run each operator with production settings, given a session and a data directory."""

from collections.abc import Iterator
from hashlib import sha256
from itertools import cycle, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    expr,
    get,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
)

from costloom.llm.bpe import Vocabulary, encode_texts
from costloom.llm.chat import format_chats, extract_loss_texts, parse_turns
from costloom.llm.clustering import cluster_vectors
from costloom.llm.collocations import mine_collocations
from costloom.llm.jaccard import jaccard_components
from costloom.llm.licenses import find_licenses
from costloom.llm.main_text import (
    extract_main_text,
    fit_extractor,
    fit_names,
    label_by_markup,
)
from costloom.llm.mixing import Source, mix_sources
from costloom.llm.neighbors import find_nearest_neighbors
from costloom.llm.quality import apply_quality_rules
from costloom.llm.repeats import remove_repeated_substrings
from costloom.llm.substrings import deduplicate_substrings
from costloom.llm.toxicity import fit_toxicity, label_sentences, score_toxicity
from costloom.sources.filesystem import STRICT_READ_OPTIONS

_REMOVED_LENGTH_SQL = (
    "aggregate(removed_spans, 0L, (total, span) -> total + span.stop - span.start)"
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; a corrupt or missing file fails the job."""
    return spark.read.options(**STRICT_READ_OPTIONS).parquet(
        f"{data_dir}/{name}.parquet"
    )


def rotating_weights(sources: list[Source]) -> Iterator[int]:
    """Assign the weights 5, 2 and 1 to the sorted sources in round-robin order."""
    return islice(cycle((5, 2, 1)), len(sources))


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's word and line metrics, and whether it passes the quality rules."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return apply_quality_rules(docs).drop("text", "clean_text")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words taken from each document for a source mix the same size as the corpus."""
    docs = read_table(spark, sf_dir, "documents")
    usage = mix_sources(docs, rotating_weights, carry=["doc_id", "source"]).usage()
    return usage.select("doc_id", "size", "source_size", "target", "taken", "source")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove repeats of 200+ bytes; return per-document counts and a digest of the kept bytes."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return remove_repeated_substrings(docs, min_bytes=200).selectExpr(
        "doc_id",
        f"length(kept_bytes) + {_REMOVED_LENGTH_SQL} AS n_bytes",
        f"{_REMOVED_LENGTH_SQL} AS n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def article_texts(pages: DataFrame, labelled: DataFrame) -> DataFrame:
    """Extract each page's main text, training on ``labelled`` and a sample labelled by markup."""
    auto_labelled = label_by_markup(pages, fit_names(labelled), max_pages=60)
    model = fit_extractor(labelled.select("html", "main_text").union(auto_labelled))
    return extract_main_text(pages.select("page_id", "url", "html"), model).drop("html")


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top 20 neighbors by inner product for each vector whose id is divisible by 20."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return find_nearest_neighbors(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's primary license, all licenses, modified licenses and findings."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return find_licenses(docs).drop("text")


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a quarter of the labels from training."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    held_out = expr("crc32(cast(doc_id AS string)) % 4 <=> 2")
    labels = read_table(spark, sf_dir, "labels").where(~held_out)
    scored = score_toxicity(
        docs, fit_toxicity(label_sentences(docs, labels)), threshold=0.3
    )
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard threshold of 0.85 on four-word shingles."""
    docs = read_table(spark, sf_dir, "documents")
    return jaccard_components(docs, shingle_words=4, threshold=0.85)


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and the decoded text."""
    vocabulary = Vocabulary.load()
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    ids = col("token_ids")
    return encode_texts(docs, vocabulary).select(
        "doc_id",
        size(ids).cast("long").alias("n_tokens"),
        sha2(array_join(ids.cast("array<string>"), " "), 256).alias("ids_sha256"),
        sha2(vocabulary.decode(ids), 256).alias("decoded_sha256"),
    )


def vector_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign vectors to 8 clusters, with inertias (null on long overflow) and centroid digests."""
    result = cluster_vectors(
        read_table(spark, sf_dir, "embeddings"), 8, 64, rounds=10, seed=3
    )
    *cluster_inertias, total_inertia = (
        lit(inertia if inertia < 2**63 else None).cast("long")
        for inertia in (*result.inertias, sum(result.inertias))
    )
    serialized_centroids = (
        ",".join(map(str, centroid)).encode() for centroid in result.centroids
    )
    digests = [lit(sha256(text).hexdigest()) for text in serialized_centroids]
    return result.assignments.withColumns(
        {
            "cluster_inertia": get(array(*cluster_inertias), "cluster").cast("long"),
            "inertia": total_inertia,
            "centroid_sha256": get(array(*digests), "cluster").cast("string"),
        }
    )


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove previously seen 20-word runs; return per-document counts and a digest of the rest."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return deduplicate_substrings(docs, window_words=20).selectExpr(
        *("doc_id", "n_words", f"{_REMOVED_LENGTH_SQL} AS n_removed"),
        r"sha2(trim(regexp_replace(kept_text, r'\s\s++|[\t-\r]', ' ')), 256) AS kept_sha256",
    )


def top_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each language's 2,000 highest-scoring collocations that occur at least 100 times."""
    docs = read_table(spark, sf_dir, "documents")
    return mine_collocations(
        docs, min_count=100, max_words=5, absorbed_percent=100, top=2000
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Hash each conversation's turns and loss targets, parsed back from its formatted windows."""
    text = col("text")
    parsed_window = struct(
        "first_turn",
        F.slice(parse_turns(text), col("n_repeated") + 1, col("n_new")).alias("turns"),
        array_join(extract_loss_texts(text, col("loss_spans")), "").alias("loss"),
    )
    lines_sql = r"transform(flatten(windows.turns), turn -> concat(turn.role, '\n', turn.text, '\n'))"
    return (
        format_chats(turns)
        .groupBy("conv_id")
        .agg(
            sort_array(collect_list(parsed_window)).alias("windows"),
            F.sum(length(text)).alias("formatted_chars"),
        )
        .selectExpr(
            "conv_id",
            "bigint(size(flatten(windows.turns))) AS n_turns",
            f"sha2(array_join({lines_sql}, ''), 256) AS turns_sha256",
            "bigint(length(array_join(windows.loss, ''))) AS loss_chars",
            "sha2(array_join(windows.loss, ''), 256) AS loss_sha256",
            "formatted_chars",
            "bigint(size(windows)) AS n_windows",
        )
    )
