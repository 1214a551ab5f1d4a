"""Test the command-line interface for the corpus operators."""

import os
from pathlib import Path

import pytest

from dewline.llm import cli, queries
from dewline.llm.archives import read_warc
from dewline.session import scratch_folder


def run(spark, *args: object) -> None:
    cli.run(spark, cli.build_parser().parse_args(map(str, args)))


def make_cli_case(
    command: str, added_column: str, table: str = "documents", **path_options: str
):
    """Build a test case that runs ``command`` on a stored table. Paths may use ``{data}`` and ``{tokenizers}``."""

    def query(spark, data_dir):
        base_dirs = {"data": data_dir, "tokenizers": os.environ.get("TOKENIZER_DIR")}
        output_path = (scratch_folder(spark, command) / "output").path
        options = (
            f"--{option}={path.format(**base_dirs)}"
            for option, path in path_options.items()
        )
        run(spark, command, f"{data_dir}/{table}.parquet", output_path, *options)
        return spark.read.parquet(output_path)

    return pytest.param(query, "small_fleet", table, added_column, id=command)


@pytest.mark.parametrize(
    ("query", "fleet", "table", "added"),
    [
        make_cli_case("passages", "kept_text"),
        make_cli_case("copies", "class_id"),
        make_cli_case("embeddings", "component_id", "embeddings"),
        make_cli_case(
            "contamination", "contaminated", benchmark="{data}/benchmark.parquet"
        ),
        make_cli_case("languages", "lang_spans", examples="{data}/documents.parquet"),
        make_cli_case("quality", "score", labels="{data}/labels.parquet"),
        make_cli_case("licenses", "license_matches"),
        make_cli_case(
            "tokens",
            "token_offsets",
            ranks="{tokenizers}/" + queries.MULTILINGUAL_RANKS,
        ),
    ],
)
def test_command_preserves_input_and_adds_column(spark, result, data_dir, table, added):
    input_df = queries.read_corpus(spark, data_dir, table)
    assert added in result.columns
    assert sorted(result.select(*input_df.columns).collect()) == sorted(
        input_df.collect()
    )


def test_chats_command_validates_against_tool_schema_file(spark, tmp_path: Path):
    # Synthetic conversation turn.
    turn = (1, 0, "assistant", '<tool_call>{"id": "a", "name": "add"}</tool_call>')
    spark.createDataFrame([turn], ["conv_id", "turn", "role", "text"]).write.parquet(
        str(tmp_path / "turns")
    )
    (tmp_path / "tools.json").write_text('{"add": {"required": ["x"]}}')
    run(
        spark,
        "chats",
        tmp_path / "turns",
        tmp_path / "events",
        "--tools",
        tmp_path / "tools.json",
    )
    assert spark.read.parquet(str(tmp_path / "events")).first().problems == [
        "$.x: required",
        "missing_result",
    ]


def test_archives_command_converts_and_reports_corrupt_records(spark, tmp_path: Path):
    # Synthetic ARC file with a truncated last record.
    filedesc = "1 0 test\nURL IP-address Archive-date Content-type Archive-length\n"
    records = [
        ("filedesc://a.arc", len(filedesc), filedesc),
        ("http://a/", 2, "hi"),
        ("http://b/", 99, "cut"),
    ]
    content = "".join(
        f"{url} 192.0.2.1 20010203040506 text/plain {size}\n{block}\n"
        for url, size, block in records
    )
    (tmp_path / "a.arc").write_text(content)
    run(
        spark,
        "archives",
        tmp_path / "a.arc",
        tmp_path / "damage",
        "--warc",
        tmp_path / "warc",
    )
    assert {row.url for row in read_warc(spark, str(tmp_path / "warc")).collect()} == {
        None,
        "http://a/",
    }
    assert spark.read.parquet(str(tmp_path / "damage")).count() == 1


def test_rejects_existing_output_before_reading_input(spark, tmp_path: Path):
    with pytest.raises(SystemExit, match="exists already"):
        run(spark, "copies", tmp_path / "missing", tmp_path)
