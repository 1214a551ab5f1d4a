"""Apply one corpus operator to a stored table, and write its result as Parquet."""

import argparse
import json
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from dewline.llm.archives import convert_arc
from dewline.llm.bpe import Tokenizer
from dewline.llm.decontamination import Decontaminator
from dewline.llm.embedding_duplicates import EmbeddingDeduplicator
from dewline.llm.language import LanguageIdentifier
from dewline.llm.licenses import LicenseScanner
from dewline.llm.near_duplicates import MinHashDeduplicator
from dewline.llm.quality import QualityClassifier
from dewline.llm.suffix_dedup import remove_repeats
from dewline.llm.tool_calls import ToolCallLinker
from dewline.session import build_session
from dewline.sources.folders import Folder

Command = Callable[[SparkSession, argparse.Namespace], DataFrame]


def archives(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Convert a folder of ARC files to WARC. The output lists the damaged stretches that were left out."""
    return convert_arc(spark, options.input, options.warc)


def languages(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Add each document's language, and its spans in one language."""
    return LanguageIdentifier.fit(spark.read.parquet(options.examples)).identify(
        spark.read.parquet(options.input)
    )


def licenses(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Add the licence texts and notices found in each document."""
    return LicenseScanner().scan(spark.read.parquet(options.input))


def quality(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Add a quality score, learned from the documents that have a label."""
    documents = spark.read.parquet(options.input)
    return QualityClassifier.fit(documents, spark.read.parquet(options.labels)).score(
        documents
    )


def copies(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Add each document's class of exact and near copies."""
    return MinHashDeduplicator().classify(spark.read.parquet(options.input))


def embeddings(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Add each embedding's component of similar vectors with the same label."""
    return EmbeddingDeduplicator().group(spark.read.parquet(options.input))


def passages(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Add the spans that repeat an earlier document, and the text that is left without them."""
    return remove_repeats(spark.read.parquet(options.input)).drop("kept_bytes")


def contamination(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Add the benchmark items that each document quotes, and whether that contaminates it."""
    return Decontaminator(spark.read.parquet(options.benchmark)).inspect(
        spark.read.parquet(options.input)
    )


def tokens(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Add each document's token ids and their byte offsets."""
    return Tokenizer.from_file(options.ranks).encode(
        spark.read.parquet(options.input), "token_offsets"
    )


def chats(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Turn chat turns into ordered events, with each tool call validated and linked to its result."""
    return ToolCallLinker(json.loads(Path(options.tools).read_bytes())).link(
        spark.read.parquet(options.input)
    )


def build_parser() -> argparse.ArgumentParser:
    """The command line: a command, its input and output, and whatever else it has to read."""
    parser = argparse.ArgumentParser(prog="dewline.llm", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Command, **locations: str) -> None:
        subparser = commands.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        subparser.add_argument("input", help="the table or folder to read")
        subparser.add_argument("output", help="a folder that does not exist yet")
        for name, meaning in locations.items():
            subparser.add_argument(f"--{name}", required=True, help=meaning)

    add(archives, warc="a new folder for the WARC files")
    add(languages, examples="a table with the columns text and lang")
    add(licenses)
    add(quality, labels="a table with the columns doc_id and quality")
    add(copies)
    add(embeddings)
    add(passages)
    add(contamination, benchmark="a table with the columns item_id and text")
    add(tokens, ranks="a local file of tokens in base 64 and their ranks")
    add(
        chats,
        tools="a local JSON file that maps each tool's name to the schema of its arguments",
    )
    return parser


def run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a parsed command. An output that exists is refused before any work is done."""
    if Folder(spark, options.output).exists():
        raise SystemExit(f"dewline.llm: {options.output} exists already")
    options.command(spark, options).write.parquet(options.output)


def main(arguments: Sequence[str] | None = None) -> None:
    """Parse the command line, start a session and run the command."""
    options = build_parser().parse_args(arguments)
    run(build_session(f"dewline.llm {options.command.__name__}"), options)
