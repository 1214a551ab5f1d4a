"""Test the CLI against the example single-machine deployment."""

import tomllib
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from dewline import catalog
from dewline.cli import main
from dewline.deployment import ConfigurationError, Deployment
from dewline.plans import messages, minutes_sql, retention_sql, summaries_sql
from dewline.sources.registry import RegistryDatabase
from dewline.sources.topics import JsonFolder, KafkaTopic
from dewline.streaming import minute_job_sql
from dewline.variants import STANDARD
from tests.compare import assert_matches_sql

EXAMPLES_DIR = Path(__file__).parent.parent / "examples"
LAPTOP_CONFIG_PATH = str(EXAMPLES_DIR / "laptop.toml")


@pytest.fixture
def site(spark, odd_fleet, tmp_path, monkeypatch):
    """Open the example deployment using the test SparkSession."""
    monkeypatch.setenv("FLEET_DATA", odd_fleet)
    monkeypatch.setenv("FLEET_WORK", str(tmp_path))
    monkeypatch.setattr(
        "dewline.deployment.build_session", lambda name, settings: spark
    )
    return Deployment.open(LAPTOP_CONFIG_PATH)


def test_live_publishes_each_minute_once(spark, site, odd_fleet, tmp_path):
    main([LAPTOP_CONFIG_PATH, "live"])
    main([LAPTOP_CONFIG_PATH, "live"])
    published_df = JsonFolder(str(tmp_path / "published")).read(
        spark, STANDARD.published_schema
    )
    assert_matches_sql(published_df, odd_fleet, minute_job_sql.PUBLISHED_MINUTES)


def test_streams_and_reports_run_on_ingested_archive(spark, site, tmp_path):
    config_path = tmp_path / "chained.toml"
    config_path.write_text(
        Path(LAPTOP_CONFIG_PATH)
        .read_text()
        .replace("DATA}/readings.parquet", "WORK}/results/archive")
    )
    main([str(config_path), "ingest"])
    main([str(config_path), "stream", "latest-state"])
    main(
        [
            str(config_path),
            "report",
            "data-quality",
            "--output",
            str(tmp_path / "quality"),
        ]
    )
    archive_df = spark.read.parquet(site.result("archive").path)
    latest_state_df = catalog.REPORTS["latest-state"](site)
    assert (
        latest_state_df.groupBy().sum("reading_count").first()[0]
        == archive_df.where("id IS NOT NULL").count()
    )
    assert (
        spark.read.parquet(str(tmp_path / "quality"))
        .groupBy()
        .sum("row_count")
        .first()[0]
        == archive_df.count()
    )


@pytest.mark.parametrize(
    ("command", "table", "sql"),
    [
        (
            ["backfill", "--variant", "nullable"],
            "backfill-nullable/minutes",
            minutes_sql.BACKFILLED_NULLABLE_MINUTES,
        ),
        (["update", "daily-summary"], "daily-summary", summaries_sql.DAILY_SUMMARY),
    ],
    ids=["backfill", "update"],
)
def test_rerun_is_idempotent(spark, site, odd_fleet, command, table, sql):
    main([LAPTOP_CONFIG_PATH, *command])
    main([LAPTOP_CONFIG_PATH, *command])
    stored_df = spark.read.parquet(site.result(table).path)
    assert_matches_sql(
        stored_df, odd_fleet, f"SELECT {', '.join(stored_df.columns)} FROM ({sql})"
    )


def test_backfill_by_date_range_matches_full_backfill(spark, site, odd_fleet):
    def read_backfill_table(name):
        return spark.read.parquet((site.result("backfill-standard") / name).path)

    main([LAPTOP_CONFIG_PATH, "backfill", "--dates", "2025-03-30", "2025-04-01"])
    assert (
        read_backfill_table("minutes").where("result_date < '2025-03-30'").count() == 0
    )
    main([LAPTOP_CONFIG_PATH, "backfill", "--dates", "1969-01-01", "2025-03-29"])
    minutes_df = read_backfill_table("minutes")
    sql = f"SELECT {', '.join(minutes_df.columns)} FROM ({minutes_sql.BACKFILLED_MINUTES})"
    assert_matches_sql(minutes_df, odd_fleet, sql)
    assert (
        read_backfill_table("untimed").count()
        == site.readings().where("event_time IS NULL").count()
    )


def test_sql_preserves_rows_of_table_dropped_from_catalog(spark, site):
    for _ in range(2):
        spark.sql("DROP TABLE IF EXISTS halls")
        main(
            [
                LAPTOP_CONFIG_PATH,
                "sql",
                "--into",
                "halls",
                "SELECT id FROM device_types WHERE type_name = 'hall'",
            ]
        )
    assert (
        spark.table("halls").count()
        == 2 * site.device_types().where("type_name = 'hall'").count()
    )


def test_saved_model_scores_in_later_run(spark, site, tmp_path):
    model_path = str(tmp_path / "model")
    scores_path = str(tmp_path / "scores")
    main([LAPTOP_CONFIG_PATH, "train", "fault-risk", "--model", model_path])
    main(
        [
            LAPTOP_CONFIG_PATH,
            "score",
            "fault-risk",
            "--model",
            model_path,
            "--output",
            scores_path,
        ]
    )
    assert spark.read.parquet(scores_path).select("fault_score").distinct().count() > 1


def test_strict_validation_exits_with_error_message(site, tmp_path):
    with pytest.raises(
        SystemExit, match=r"unreadable message at partition 0, offset \d+"
    ):
        main(
            [
                LAPTOP_CONFIG_PATH,
                "validate",
                "--strict",
                "--output",
                str(tmp_path / "gate"),
            ]
        )


def test_all_catalog_entries_are_wired_up(site, empty_fleet, monkeypatch):
    monkeypatch.setenv("FLEET_DATA", empty_fleet)
    with ThreadPoolExecutor(max_workers=6) as pool:
        list(
            pool.map(
                lambda name: catalog.TABLES[name](site, site.result(name)),
                catalog.TABLES,
            )
        )
        assert all(
            pool.map(lambda report: report(site).columns, catalog.REPORTS.values())
        )
        list(
            pool.map(
                lambda name: catalog.MODELS[name].train(site, site.result(name)),
                catalog.MODELS,
            )
        )
        assert all(
            pool.map(
                lambda name: catalog.MODELS[name]
                .score(site, site.result(name))
                .columns,
                catalog.MODELS,
            )
        )
    assert all(catalog.build_stream_job(site, name) for name in catalog.STREAMS)


def test_readme_lists_all_catalog_entries():
    readme = (EXAMPLES_DIR.parent / "README.md").read_text()
    names = [*catalog.REPORTS, *catalog.TABLES, *catalog.STREAMS, *catalog.MODELS]
    assert [name for name in names if f"`{name}`" not in readme] == []


def test_credentials_are_read_from_environment(spark, monkeypatch):
    deployment = Deployment(
        spark, tomllib.loads((EXAMPLES_DIR / "cluster.toml").read_text())
    )
    assert isinstance(deployment.source(), KafkaTopic)
    assert isinstance(deployment.output(), KafkaTopic)
    monkeypatch.setenv("REGISTRY_USER", "reader")
    monkeypatch.delenv("REGISTRY_PASSWORD", raising=False)
    with pytest.raises(ConfigurationError, match="REGISTRY_PASSWORD is not set"):
        deployment.registry()
    # Dummy credentials, used only in this test.
    monkeypatch.setenv("REGISTRY_PASSWORD", "made-up")
    registry = deployment.registry()
    assert isinstance(registry, RegistryDatabase)
    assert registry.options["password"] == "made-up"
    assert "made-up" not in repr(registry)


@pytest.mark.parametrize(
    ("source", "message"),
    [
        ({}, "needs a kind, one of: kafka, parquet, json"),
        ({"kind": "json", "url": "/data"}, "does not fit kind json"),
    ],
)
def test_invalid_config_raises_descriptive_error(spark, source, message):
    with pytest.raises(ConfigurationError, match=message):
        Deployment(spark, {"source": source}).source()


def test_sql_rejects_schema_mismatch(spark, site):
    main(
        [
            LAPTOP_CONFIG_PATH,
            "sql",
            "--into",
            "names",
            "SELECT type_name FROM device_types",
        ]
    )
    spark.sql("DROP TABLE names")
    with pytest.raises(SystemExit, match="holds struct<type_name:string>"):
        main(
            [
                LAPTOP_CONFIG_PATH,
                "sql",
                "--into",
                "names",
                "SELECT id FROM device_types",
            ]
        )


def test_validation_requires_partitions_and_offsets(spark, tmp_path):
    (tmp_path / "lines.txt").write_text("a made-up line that is no message\n")
    deployment = Deployment(spark, {"source": {"kind": "json", "path": str(tmp_path)}})
    with pytest.raises(ConfigurationError, match="needs partitions and offsets"):
        deployment.positioned_messages()
    with pytest.raises(PySparkException, match="a partition and an offset"):
        messages.validate(deployment.messages()).collect()


def test_retain_maintains_tiered_archive(site, odd_fleet):
    main(
        [LAPTOP_CONFIG_PATH, "retain", f"{odd_fleet}/readings.parquet", "--number", "0"]
    )
    assert_matches_sql(
        catalog.REPORTS["tiered-archive"](site), odd_fleet, retention_sql.TIERED_DAYS
    )
