"""Test the BPE tokenizer against the reference pre-tokenizer regex and tiktoken."""

import itertools
from dataclasses import replace

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from dewline.llm.blocks import TextBuffer
from dewline.llm.bpe import Encoder, Tokenizer
from dewline.llm.queries import load_multilingual_tokenizer
from tests.llm.corpora import (
    preserves_clashing_columns,
    generate_prose,
    table,
    with_clashing_columns,
)

PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
EDGE_CASE_TEXT = st.text("'strevmldSx é1½!.\n\t\xa0\x1ć　中😀", max_size=30)


def build_tiktoken_encoding(tokenizer: Tokenizer) -> tiktoken.Encoding:
    ranks = {token: rank for rank, token in enumerate(tokenizer.tokens.to_pylist())}
    return tiktoken.Encoding(
        "test", pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return load_multilingual_tokenizer()


@pytest.fixture(scope="module")
def expected_ids(tokenizer):
    return build_tiktoken_encoding(tokenizer).encode_ordinary


def pretokenize(tokenizer: Tokenizer, texts: list[str]) -> list[str]:
    buffer = TextBuffer.of(pa.array(texts, pa.string()))
    return (
        TextBuffer(buffer.data, tokenizer.pretokenizer.boundaries(buffer))
        .to_arrow()
        .cast(pa.string())
        .to_pylist()
    )


@settings(deadline=None, max_examples=300)
@given(st.lists(EDGE_CASE_TEXT, max_size=4))
def test_pretokenizer_matches_regex(tokenizer, texts):
    assert pretokenize(tokenizer, texts) == [
        piece for text in texts for piece in regex.findall(PRETOKENIZER_PATTERN, text)
    ]


def test_pretokenizer_matches_regex_on_all_short_texts(tokenizer):
    texts = [
        "".join(chars)
        for length in range(6)
        for chars in itertools.product("'sl1! \n", repeat=length)
    ]
    assert pretokenize(tokenizer, texts) == [
        piece for text in texts for piece in regex.findall(PRETOKENIZER_PATTERN, text)
    ]


def test_encoding_matches_tiktoken_across_unicode_range(tokenizer, expected_ids):
    code_points = [
        code_point
        for code_point in range(0, 0x110000, 13)
        if not 0xD800 <= code_point < 0xE000
    ]
    text = "".join(
        f"a{chr(code_point)}'s 1{chr(code_point)}" for code_point in code_points
    )
    assert Encoder(tokenizer).encode(pa.array([text])).to_pylist() == [
        expected_ids(text)
    ]


def test_full_cache_does_not_affect_encoding(tokenizer, expected_ids):
    encoder = Encoder(replace(tokenizer, cache_size=40))
    for seed in (1, 2, 1):
        assert encoder.encode(pa.array([generate_prose(seed, 200)])).to_pylist() == [
            expected_ids(generate_prose(seed, 200))
        ]


def test_edge_case_rows_round_trip(spark, tokenizer, expected_ids):
    long_word = generate_prose(2, 3000, "west").replace(" ", "").replace(".", "")
    texts = [
        None,
        "",
        " ",
        "<|endoftext|>",
        "a" * 5001,
        " " * 999,
        long_word,
        generate_prose(1, 300_000, "east"),
        "\0",
        "x",
        "x",
    ]
    documents_df = with_clashing_columns(
        table(spark, [(None, text) for text in texts]), "token_ids"
    )
    actual = tokenizer.decode(tokenizer.encode(documents_df, "token_offsets")).collect()
    assert len(actual) == len(texts) and preserves_clashing_columns(actual)
    token_lengths = [len(token) for token in tokenizer.tokens.to_pylist()]
    for row in actual:
        assert row.token_ids == expected_ids(row.text or "")
        assert row.decoded == (row.text or "").encode()
        assert (
            row.token_offsets
            == [
                0,
                *itertools.accumulate(
                    token_lengths[token_id] for token_id in row.token_ids
                ),
            ][:-1]
        )


def test_invalid_utf8_becomes_replacement_character(spark, tokenizer):
    # The input is intentionally invalid UTF-8.
    documents_df = spark.range(1).select(lit(b"a\xffb").cast("string").alias("text"))
    assert (
        tokenizer.encode(documents_df, "decoded").select("decoded").first()[0]
        == "a�b".encode()
    )


def test_handles_empty_input(spark, tokenizer):
    assert tokenizer.encode(table(spark, [])).count() == 0


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        Tokenizer.from_ranks({b"a": 0})
