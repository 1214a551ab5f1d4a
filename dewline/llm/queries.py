"""Queries that apply the corpus operators to the tables in a data directory and return compact, auditable results."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    crc32,
    get,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
)

from dewline.llm.bpe import Tokenizer
from dewline.llm.decontamination import Decontaminator
from dewline.llm.embedding_duplicates import EmbeddingDeduplicator
from dewline.llm.language import LanguageIdentifier
from dewline.llm.licenses import LicenseScanner
from dewline.llm.near_duplicates import MinHashDeduplicator
from dewline.llm.quality import QualityClassifier
from dewline.llm.suffix_dedup import remove_repeats

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read ``<table>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether a row's ``doc_id`` hashes to ``fold`` out of ``n_folds``. Null ids belong to no fold."""
    return coalesce(crc32(col("doc_id").cast("string")) % n_folds == fold, lit(False))


def load_multilingual_tokenizer(tokenizer_dir: str | None = None) -> Tokenizer:
    """Load the tokenizer from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return Tokenizer.from_file(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], MULTILINGUAL_RANKS)
    )


def train_quality_classifier(
    documents: DataFrame, labels: DataFrame
) -> QualityClassifier:
    """Train a quality classifier, holding out one third of the labels for evaluation."""
    return QualityClassifier.fit(documents, labels.where(~in_fold(1, 3)))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's k-NN quality score and prediction, and whether its label was held out."""
    documents = read_corpus(spark, data_dir).select("doc_id", "text")
    scored = train_quality_classifier(
        documents, read_corpus(spark, data_dir, "labels")
    ).score(documents)
    return scored.select(
        "doc_id", in_fold(1, 3).alias("held_out"), "score", "predicted"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's spans of 50+ bytes duplicated from earlier documents, and hash the remaining bytes."""
    deduplicated = remove_repeats(read_corpus(spark, data_dir).select("doc_id", "text"))
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    return deduplicated.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - octet_length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    encoded = load_multilingual_tokenizer().encode(
        read_corpus(spark, data_dir).select("doc_id", "text"), "decoded"
    )
    return encoded.select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's link count (same label, cosine >= 0.93), connected component and ``kept`` flag."""
    grouped = EmbeddingDeduplicator().group(read_corpus(spark, data_dir, "embeddings"))
    return grouped.select("vec_id", "n_links", "component_id", "kept")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best licence match with its Dice coefficient and byte range, and all detected licences."""
    scanned = LicenseScanner().scan(
        read_corpus(spark, data_dir).select("doc_id", "text")
    )
    best_match = get("license_matches", 0)
    return scanned.select(
        "doc_id",
        "license",
        "dice",
        best_match["start"].alias("start_byte"),
        best_match["end"].alias("end_byte"),
        size("license_matches").alias("n_matches"),
        array_join(sort_array(array_distinct("license_matches.license")), ",").alias(
            "licenses"
        ),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's primary language and monolingual span count, holding out one fifth from training."""
    documents = read_corpus(spark, data_dir)
    held_out = in_fold(0, 5)
    predictions = LanguageIdentifier.fit(documents.where(~held_out)).identify(
        documents.select("doc_id", "text")
    )
    n_spans = size("lang_spans").alias("n_spans")
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", n_spans
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, and summarise the matching benchmark items."""
    inspected = Decontaminator(read_corpus(spark, data_dir, "benchmark")).inspect(
        read_corpus(spark, data_dir)
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    n_items = size("item_ids").cast("long").alias("n_items")
    return inspected.select(
        "doc_id",
        "n_words",
        "n_hit",
        n_items,
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class, keyed by its smallest id, and whether the document has that id."""
    classified = MinHashDeduplicator().classify(read_corpus(spark, data_dir))
    is_representative = col("doc_id").eqNullSafe(col("class_id")).alias("kept")
    return classified.select("doc_id", "class_id", "class_size", is_representative)
