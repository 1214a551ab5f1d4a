"""Test the queries and pipeline on recorded tables, and the pipeline on synthetic edge cases."""

import hashlib
from collections import Counter
from pathlib import Path

import pytest

import corpus_pipeline
from dewline.llm import queries, queries_sql
from tests.compare import (
    assert_sql_checks_pass,
    assert_matches_sql,
    collect_sorted_rows,
)
from tests.llm import test_bpe, test_quality, test_suffix_dedup
from tests.llm.corpora import (
    preserves_clashing_columns,
    generate_prose,
    table,
    with_clashing_columns,
)


def sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


def parametrize_recorded_data(query):
    return pytest.mark.parametrize(("query", "fleet"), [(query, "small_fleet")])


def write_corpus(
    spark,
    output_dir: Path,
    documents: list[tuple],
    labels: list[tuple],
    benchmark_items: list[tuple],
) -> str:
    rows = [(doc_id, text, len(text or "")) for doc_id, text in documents]
    tables = {
        "documents": with_clashing_columns(
            table(spark, rows, "doc_id long, text string, n_chars long"), "kept_text"
        ),
        "labels": table(spark, labels, test_quality.LABELS_SCHEMA),
        "benchmark": table(spark, benchmark_items, "item_id long, text string"),
    }
    for name, rows in tables.items():
        rows.write.parquet(str(output_dir / f"{name}.parquet"))
    return str(output_dir)


@pytest.fixture(scope="module")
def planted_corpus(spark, tmp_path_factory):
    """Write labelled high- and low-quality documents, plus one test case per pipeline stage from ID 1000 on."""
    examples = [
        (doc_id, *test_quality.make_labelled_example(doc_id)) for doc_id in range(120)
    ]
    stage_cases = [
        *[(1000, generate_prose("copied", 200))] * 2,
        (1001, generate_prose("copied", 203)),
        (1002, f"{generate_prose('own', 90)}\n{generate_prose('copied', 63)}"),
        (1003, f"{generate_prose('leak', 90)} {generate_prose('item', 18)}"),
        (1004, generate_prose("long", 100_000)),
        (1005, None),
        (1006, ""),
        (None, generate_prose("no id", 90)),
    ]
    documents = [row[:2] for row in examples] + stage_cases
    labels = [row[::2] for row in examples]
    return write_corpus(
        spark,
        tmp_path_factory.mktemp("planted"),
        documents,
        labels,
        [(1, generate_prose("item", 18))],
    )


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    return write_corpus(spark, tmp_path_factory.mktemp("empty-corpus"), [], [], [])


@pytest.mark.parametrize(("query", "fleet"), [(corpus_pipeline.run, "planted_corpus")])
def test_pipeline_applies_every_stage_and_keeps_clean_documents(result):
    rows = result.collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        [*range(1, 120, 2), 1000, 1002, 1004, None]
    )
    assert [row.text for row in rows if row.doc_id == 1002] == [
        generate_prose("own", 90) + "\n"
    ]
    assert all(
        row.round_trips
        and row.n_chars == len(row.text)
        and row.kept_text == "kept_text"
        for row in rows
    )
    assert preserves_clashing_columns(rows)


@pytest.mark.parametrize(("query", "fleet"), [(corpus_pipeline.run, "empty_corpus")])
def test_pipeline_handles_empty_corpus(result):
    assert result.count() == 0


def test_pipeline_resumes_from_failed_stage(spark, folder, planted_corpus):
    def filter_stage(spark, docs_df, data_dir):
        return docs_df.where("doc_id = 1")

    def failing_stage(spark, docs_df, data_dir):
        raise ConnectionError

    with pytest.raises(ConnectionError):
        corpus_pipeline.run(
            spark,
            planted_corpus,
            folder.path,
            [("first", filter_stage), ("second", failing_stage)],
        )
    assert (
        corpus_pipeline.run(
            spark,
            planted_corpus,
            folder.path,
            [("first", failing_stage), ("second", filter_stage)],
        ).count()
        == 1
    )


@pytest.mark.parametrize("fleet", ["small_fleet"])
@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.embedding_components, queries_sql.EMBEDDING_COMPONENTS),
        (queries.benchmark_overlap, queries_sql.BENCHMARK_OVERLAP),
    ],
    ids=["embeddings", "benchmark"],
)
def test_result_matches_reference_sql(result, data_dir, sql):
    assert_matches_sql(result, data_dir, sql)


@parametrize_recorded_data(queries.repeated_passages)
def test_repeated_passages_match_brute_force(spark, result, data_dir):
    expected = test_suffix_dedup.brute_force(
        collect_sorted_rows(queries.read_corpus(spark, data_dir), "doc_id", "text")
    )
    actual_df = result.selectExpr(
        "doc_id", "kept_sha256", "n_bytes - n_removed", "n_spans"
    )
    assert collect_sorted_rows(actual_df) == sorted(
        (doc_id, sha256(kept_bytes), len(kept_bytes), n_spans)
        for doc_id, kept_bytes, n_spans in expected
    )


@parametrize_recorded_data(queries.token_round_trips)
def test_tokens_match_tiktoken(spark, result, data_dir):
    encode = test_bpe.build_tiktoken_encoding(
        queries.load_multilingual_tokenizer()
    ).encode_ordinary
    assert collect_sorted_rows(result) == [
        (
            doc_id,
            len(encode(text)),
            sha256(",".join(map(str, encode(text))).encode()),
            sha256(text.encode()),
        )
        for doc_id, text in collect_sorted_rows(
            queries.read_corpus(spark, data_dir), "doc_id", "text"
        )
    ]


@parametrize_recorded_data(queries.near_duplicate_classes)
def test_duplicates_share_class_identified_by_min_doc_id(result, data_dir):
    checks = """
        SELECT count(DISTINCT class_id) OVER (PARTITION BY text) = 1,
               class_id = min(doc_id) OVER (PARTITION BY class_id)
        FROM result FULL JOIN documents USING (doc_id)
    """
    assert_sql_checks_pass(result, data_dir, checks)


@pytest.mark.parametrize(
    ("query", "fleet"), [(queries.document_licenses, "large_fleet")]
)
def test_license_detection_matches_presence_of_notice(result, data_dir):
    checks = "SELECT (n_matches > 0) = regexp_matches(text, 'icense|rights') FROM result JOIN documents USING (doc_id)"
    assert_sql_checks_pass(result, data_dir, checks)


@pytest.mark.parametrize(("query", "fleet"), [(queries.quality_scores, "large_fleet")])
def test_quality_classifier_accuracy_on_held_out_documents(result, data_dir):
    checks = "SELECT avg((predicted = quality)::INT) >= 0.97 FROM result JOIN labels USING (doc_id) WHERE held_out"
    assert_sql_checks_pass(result, data_dir, checks + " GROUP BY quality")


@pytest.mark.parametrize(
    ("query", "fleet"), [(queries.document_languages, "large_fleet")]
)
def test_language_detection_accuracy_on_held_out_documents(result, data_dir):
    checks = "SELECT avg((lang_pred = lang)::INT) >= 0.97 FROM result JOIN documents USING (doc_id) WHERE held_out"
    assert_sql_checks_pass(result, data_dir, checks + " GROUP BY lang")
