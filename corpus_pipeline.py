"""Convert raw documents to token ids: filter by quality, deduplicate, decontaminate and tokenize.

Each stage reads the previous stage's output and is written to Parquet before the next one starts. All stages but the
last preserve their input columns, including any extra ones. Empty input produces empty output.
"""

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size, when

from dewline.llm.blocks import pack_row
from dewline.llm.decontamination import Decontaminator
from dewline.llm.near_duplicates import MinHashDeduplicator
from dewline.llm.queries import (
    load_multilingual_tokenizer,
    train_quality_classifier,
    read_corpus,
)
from dewline.llm.suffix_dedup import remove_repeats
from dewline.session import build_session, scratch_folder
from dewline.sources.folders import Folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scoring below 0.5, including null and empty texts. Without usable labels, keep all others."""
    return train_quality_classifier(docs, read_corpus(spark, sf_dir, "labels")).filter(
        docs
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, including repeated rows, keeping one row with the smallest id per group."""
    return MinHashDeduplicator().deduplicate(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 bytes or more that occur in a document with a smaller id, and drop documents left empty.

    ``n_chars`` is recomputed for modified texts. All other rows, such as those with a null id or text, are unchanged.
    """
    packed_df = docs.select("doc_id", "text", pack_row(docs, "text").alias("rest"))
    is_modified = size("removed_spans") > 0
    deduplicated_df = remove_repeats(packed_df).where(
        ~is_modified | (col("kept_text") != "")
    )
    row = col("rest").withField(
        "text", when(is_modified, col("kept_text")).otherwise(col("text"))
    )
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars",
            when(is_modified, length("kept_text")).otherwise(col("rest.n_chars")),
        )
    return deduplicated_df.select(*(row[name].alias(name) for name in docs.columns))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words in benchmark passages. Null and empty texts are kept."""
    return Decontaminator(read_corpus(spark, sf_dir, "benchmark")).decontaminate(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trips`` (whether the ids decode back to the original text).

    Input columns with those names are overwritten, and ``decoded`` is dropped. Null text counts as empty (no tokens).
    """
    round_trips = col("decoded") == coalesce("text", lit("")).cast("binary")
    derived_columns = {
        "n_tokens": size("token_ids").cast("long"),
        "round_trips": round_trips,
    }
    return (
        load_multilingual_tokenizer()
        .encode(docs, "decoded")
        .withColumns(derived_columns)
        .drop("decoded")
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("minhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("byte_level_bpe", tokenize),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    stages: list[tuple] = STAGES,
) -> DataFrame:
    """Run the stages on the ``documents`` table of a data folder that also contains ``labels`` and ``benchmark``.

    Each stage's table is committed atomically under its name in ``output`` (a scratch folder by default). Stages whose
    table already exists are skipped, so an interrupted run can be resumed.
    """
    docs = read_corpus(spark, sf_dir)
    output_dir = Folder(spark, output) if output else scratch_folder(spark, "corpus")
    for name, stage in stages:
        if not (output_dir / name).exists():
            staging_dir = output_dir / f"_attempt-{uuid.uuid4().hex}"
            stage(spark, docs, sf_dir).write.parquet(staging_dir.path)
            staging_dir.move_to(output_dir / name)
        docs = spark.read.parquet((output_dir / name).path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data", help="the folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="the folder that gets one table per stage")
    options = parser.parse_args()
    run(build_session("corpus pipeline"), options.data, options.output)
