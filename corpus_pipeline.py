"""Pipeline from raw documents to training tokens: filter, deduplicate twice, mix and tokenize.

Each stage takes ``(spark, docs, sf_dir)``. All but the last return the ``documents`` schema, with
``n_chars`` recomputed from the output text. Every stage processes texts of any length without
truncation, ignores extra columns and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    length,
    lit,
    octet_length,
    row_number,
    size,
    when,
    xxhash64,
)

from costloom.llm.bpe import Vocabulary, encode_texts
from costloom.llm.jaccard import drop_near_duplicates
from costloom.llm.mixing import mix_sources
from costloom.llm.quality import apply_quality_rules
from costloom.llm.queries import read_table, rotating_weights
from costloom.llm.repeats import remove_repeated_substrings
from costloom.llm.steps import keep


def _as_documents(df: DataFrame, text_col: str) -> DataFrame:
    text = col(text_col)
    n_chars = length(text).cast("long")
    return df.select(
        "doc_id", text.alias("text"), "lang", "source", n_chars.alias("n_chars")
    )


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines and documents that fail the quality rules, including null and empty documents.

    Duplicate rows are either all kept or all dropped.
    """
    return _as_documents(apply_quality_rules(docs).where("kept"), "clean_text")


def drop_similar_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates at a Jaccard similarity threshold of 0.8 over five-word shingles.

    Each group keeps its lowest ID, with null IDs sorted last. Duplicate rows collapse to one.
    Null and blank texts never match and are kept.
    """
    return _as_documents(
        drop_near_duplicates(docs, shingle_words=5, threshold=0.8), "text"
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated substrings of at least 200 bytes, then drop null and blank documents.

    IDs are ignored, so duplicate rows of at least that length are all removed.
    """
    deduped_df = _as_documents(
        remove_repeated_substrings(docs, min_bytes=200), "kept_text"
    )
    return deduped_df.where(col("text").rlike(r"\S"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources by weight, emitting a document once per sampled epoch with its original ID.

    Null is treated as its own source, null texts contribute nothing, and each input row counts
    as a separate document.
    """
    return _as_documents(mix_sources(docs, rotating_weights).documents(), "text")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as token IDs; ``round_trip`` flags whether they decode to the original.

    ``epoch`` numbers the rows of each ID from 0, longest first, because mixing only truncates a
    document in its last epoch. Rows with a null ID are grouped by text. Null texts have no tokens.
    """
    vocabulary = Vocabulary.load()
    original_bytes = coalesce("text", lit("")).cast("binary")
    doc_window = Window.partitionBy("doc_id", when(isnull("doc_id"), xxhash64("text")))
    epoch = (
        row_number().over(doc_window.orderBy(octet_length("text").desc(), "text")) - 1
    )
    epoch_df = keep(
        docs.select("doc_id", "lang", "source", "text", epoch.alias("epoch")), "epochs"
    )
    return encode_texts(epoch_df, vocabulary).select(
        *("doc_id", "lang", "source", "epoch", "token_ids"),
        size("token_ids").cast("long").alias("n_tokens"),
        (vocabulary.decode(col("token_ids")) == original_bytes).alias("round_trip"),
    )


PIPELINE_STAGES = [
    ("quality_rules", filter_by_quality),
    ("ngram_jaccard_join", drop_similar_documents),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_weights),
    ("byte_level_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        docs = keep(stage(spark, docs, sf_dir), name)
    return docs
