"""CLI that runs each operator on a Parquet table and writes the result to a new Parquet directory."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame

from costloom.cli import spark_option
from costloom.llm.bpe import Vocabulary, encode_texts
from costloom.llm.chat import format_chats
from costloom.llm.clustering import cluster_vectors
from costloom.llm.collocations import mine_collocations
from costloom.llm.jaccard import drop_near_duplicates
from costloom.llm.licenses import find_licenses
from costloom.llm.main_text import extract_main_text, fit_extractor, label_by_markup
from costloom.llm.mixing import mix_sources
from costloom.llm.neighbors import find_nearest_neighbors
from costloom.llm.quality import apply_quality_rules
from costloom.llm.repeats import remove_repeated_substrings
from costloom.llm.substrings import deduplicate_substrings
from costloom.llm.toxicity import fit_toxicity, label_sentences, score_toxicity
from costloom.session import build_session
from costloom.sources.filesystem import STRICT_READ_OPTIONS

Arguments = argparse.Namespace


def _read_sibling_table(df: DataFrame, path: str) -> DataFrame:
    return df.sparkSession.read.options(**STRICT_READ_OPTIONS).parquet(path)


def extract(pages: DataFrame, args: Arguments) -> DataFrame:
    """Replace each page's HTML with its main text."""
    labelled_pages = (
        _read_sibling_table(pages, args.labelled)
        if args.labelled
        else label_by_markup(pages)
    )
    return extract_main_text(pages, fit_extractor(labelled_pages)).drop("html")


def clean(docs: DataFrame, args: Arguments) -> DataFrame:
    """Remove lines and documents that fail the quality rules."""
    valid_docs = apply_quality_rules(docs).where("kept")
    return valid_docs.withColumn("text", valid_docs["clean_text"]).select(docs.columns)


def dedup(docs: DataFrame, args: Arguments) -> DataFrame:
    """Keep one document from each group of near duplicates."""
    return drop_near_duplicates(docs, args.shingle_words, args.threshold)


def cut_repeats(docs: DataFrame, args: Arguments) -> DataFrame:
    """Remove passages that occur more than once."""
    cleaned_docs = remove_repeated_substrings(docs, args.min_bytes)
    return cleaned_docs.withColumn("text", cleaned_docs["kept_text"]).select(
        docs.columns
    )


def cut_copies(docs: DataFrame, args: Arguments) -> DataFrame:
    """Deduplicate passages, keeping the first occurrence of each."""
    deduped_docs = deduplicate_substrings(docs, args.window_words)
    return deduped_docs.withColumn("text", deduped_docs["kept_text"]).select(
        docs.columns
    )


def collocations(docs: DataFrame, args: Arguments) -> DataFrame:
    """List the top collocations for each language."""
    return mine_collocations(
        docs, min_count=args.min_count, max_words=args.max_words, top=args.top
    )


def licenses(docs: DataFrame, args: Arguments) -> DataFrame:
    """Add the license phrases detected in each document."""
    return find_licenses(docs)


def toxicity(docs: DataFrame, args: Arguments) -> DataFrame:
    """Add a toxicity score using a model trained on the labelled documents."""
    return score_toxicity(
        docs,
        fit_toxicity(label_sentences(docs, _read_sibling_table(docs, args.labels))),
    )


def mix(docs: DataFrame, args: Arguments) -> DataFrame:
    """Sample the sources by weight into shards of fixed-length blocks."""
    return mix_sources(
        docs, dict(args.weight), block_tokens=args.tokens, seed=args.seed
    ).blocks()


def encode(docs: DataFrame, args: Arguments) -> DataFrame:
    """Replace each text with its byte-level BPE token ids."""
    return encode_texts(docs, Vocabulary.load(args.ranks, folder=".")).drop("text")


def chats(turns: DataFrame, args: Arguments) -> DataFrame:
    """Format conversations as training windows with loss masks."""
    return format_chats(turns, budget=args.tokens)


def neighbors(vectors: DataFrame, args: Arguments) -> DataFrame:
    """Find the nearest neighbors of each query vector."""
    return find_nearest_neighbors(
        vectors, _read_sibling_table(vectors, args.queries), args.k, recall=args.recall
    )


def cluster(vectors: DataFrame, args: Arguments) -> DataFrame:
    """Assign each vector to a cluster and compute its squared distance to the centroid."""
    clustering = cluster_vectors(
        vectors, args.k, args.dimensions, rounds=args.rounds, seed=args.seed
    )
    return clustering.assignments


def weight(text: str) -> tuple[str, float]:
    """Parse a source weight in ``source=number`` format."""
    source, value = text.rsplit("=", 1)
    return source, float(value)


COMMANDS = {
    extract: {
        "--labelled": {
            "help": "table of html and main_text; by default, the pages' markup"
        }
    },
    clean: {},
    dedup: {
        "--shingle-words": {"type": int, "default": 5},
        "--threshold": {"type": float, "default": 0.8},
    },
    cut_repeats: {"--min-bytes": {"type": int, "default": 200}},
    cut_copies: {"--window-words": {"type": int, "default": 20}},
    collocations: {
        "--min-count": {"type": int, "default": 100},
        "--max-words": {"type": int, "default": 5},
        "--top": {"type": int, "default": 2000, "help": "phrases of each language"},
    },
    licenses: {},
    toxicity: {"--labels": {"required": True, "help": "table of doc_id and toxic"}},
    mix: {
        "--weight": {
            "type": weight,
            "action": "append",
            "required": True,
            "help": "SOURCE=NUMBER",
        },
        "--tokens": {"type": int, "default": 2048, "help": "length of a block"},
        "--seed": {"type": int, "default": 0},
    },
    encode: {"--ranks": {"required": True, "help": "path of a .tiktoken file"}},
    chats: {"--tokens": {"type": int, "default": 1024, "help": "budget of a window"}},
    neighbors: {
        "--queries": {"required": True, "help": "table of vec_id and embedding"},
        "--k": {"type": int, "default": 20},
        "--recall": {"type": float, "default": 0.96},
    },
    cluster: {
        "--k": {"type": int, "required": True, "help": "number of clusters"},
        "--dimensions": {
            "type": int,
            "required": True,
            "help": "length of the vectors",
        },
        "--rounds": {"type": int, "default": 10},
        "--seed": {"type": int, "default": 0},
    },
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run the selected command and return the exit status."""
    parser = argparse.ArgumentParser(
        prog="costloom.llm", description="Prepare training corpora."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, options in COMMANDS.items():
        summary = inspect.getdoc(command)
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        subparser.add_argument("input", help="Parquet file or folder")
        subparser.add_argument("output", help="new folder to write the result to")
        subparser.add_argument(
            "--conf", type=spark_option, action="append", default=[], help="KEY=VALUE"
        )
        for flag, settings in options.items():
            subparser.add_argument(flag, **settings)
    args = parser.parse_args(argv)
    spark = build_session(f"costloom {args.command.__name__}", dict(args.conf))
    input_df = spark.read.options(**STRICT_READ_OPTIONS).parquet(args.input)
    args.command(input_df, args).write.parquet(args.output)
    return 0
