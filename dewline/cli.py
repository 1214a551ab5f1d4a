"""Run a job on the locations that a deployment file names."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from dewline.catalog import MODELS, REPORTS, STREAMS, TABLES, build_stream_job
from dewline.deployment import ConfigurationError, Deployment
from dewline.plans import messages, minutes, workspace
from dewline.plans.reconciliation import reconcile_published
from dewline.plans.retention import TieredArchive
from dewline.schemas import SchemaMismatch
from dewline.sources.folders import Folder
from dewline.sources.topics import BatchLimit
from dewline.streaming.ingest import IngestJob
from dewline.streaming.minute_job import MinuteJob, Publication
from dewline.streaming.progress import logged_progress
from dewline.streaming.statements import FeedSqlJob
from dewline.variants import VARIANTS

Command = Callable[[Deployment, argparse.Namespace], None]


def live(site: Deployment, options: argparse.Namespace) -> None:
    """Publish each device's mean temperature and median humidity per minute."""
    name = f"live-{options.variant}"
    MinuteJob(
        source=site.source(),
        checkpoint=site.checkpoint(name).path,
        minutes=(site.result(name) / "minutes").path,
        rejects=None if options.strict else (site.result(name) / "rejects").path,
        publication=Publication(site.registry(), site.output(), options.sql),
        variant=VARIANTS[options.variant],
        from_latest=site.from_latest,
        interval=site.interval,
    ).run(site.spark)


def ingest(site: Deployment, options: argparse.Namespace) -> None:
    """Land the source's messages in the tables 'archive' and 'rejects'."""
    IngestJob(
        source=site.source(),
        archive=site.result("archive").path,
        rejects=site.result("rejects").path,
        checkpoint=site.checkpoint("ingest").path,
        from_latest=site.from_latest,
        interval=site.interval,
    ).run(site.spark)


def watch(site: Deployment, options: argparse.Namespace) -> None:
    """Run windowed SQL continuously on the stream 'sensor_readings', and append its rows to a table."""
    FeedSqlJob(
        source=site.source(),
        statement=options.query,
        output=site.result(options.into).path,
        rejects=site.result(f"{options.into}-rejects").path,
        checkpoint=site.checkpoint(f"watch-{options.into}").path,
        from_latest=site.from_latest,
        interval=site.interval,
    ).run(site.spark)


def stream(site: Deployment, options: argparse.Namespace) -> None:
    """Follow the archive with one of the further streaming jobs."""
    build_stream_job(site, options.name).run(site.stream_readings(), site.interval)


def backfill(site: Deployment, options: argparse.Namespace) -> None:
    """Recompute the published metrics from the archive, and store them by date."""
    folder = site.result(f"backfill-{options.variant}")
    output = (folder / "minutes").path
    untimed = (folder / "untimed").path
    minutes.backfill(
        site.readings(),
        site.device_types(),
        output,
        untimed,
        VARIANTS[options.variant],
        site.dates,
    )


def reconcile(site: Deployment, options: argparse.Namespace) -> None:
    """Hold what the output has received against the archive, and write 'differences' and 'unreadable' to a folder."""
    folder = Folder(site.spark, options.output)
    inputs = (site.readings(), site.device_types())
    recording = site.output().load(site.spark)
    variant = VARIANTS[options.variant]
    differences = reconcile_published(
        recording, *inputs, (folder / "unreadable").path, variant
    )
    differences.write.parquet((folder / "differences").path)


def retain(site: Deployment, options: argparse.Namespace) -> None:
    """Add a delivery of readings to the tiered archive, summarise its old dates, and list the folders now unused."""
    archive = TieredArchive(site.result("tiered-archive"))
    archive.land(options.number, site.spark.read.parquet(options.delivery))
    archive.retain(options.days)
    print(*archive.superseded(), sep="\n")


def update(site: Deployment, options: argparse.Namespace) -> None:
    """Bring a stored table up to date."""
    TABLES[options.name](site, site.result(options.name))


def report(site: Deployment, options: argparse.Namespace) -> None:
    """Write a report to a new Parquet folder."""
    REPORTS[options.name](site).write.parquet(options.output)


def validate(site: Deployment, options: argparse.Namespace) -> None:
    """Find where each partition holds its first unreadable message."""
    messages.validate(site.positioned_messages(), options.strict).write.parquet(
        options.output
    )


def replay(site: Deployment, options: argparse.Namespace) -> None:
    """Write the archive to a new folder as the JSON messages that sensors would send."""
    messages.export_messages(site.readings(), options.output)


def sql(site: Deployment, options: argparse.Namespace) -> None:
    """Run a query over 'readings', 'minute_results' and 'device_types', and add its rows to a table."""
    workspace.register_tables(site.readings(), site.device_types(), options.query)
    workspace.insert_into(
        site.spark, options.into, options.query, site.result(options.into).path
    )


def train(site: Deployment, options: argparse.Namespace) -> None:
    """Learn a model from the archive, and save it to a new folder."""
    MODELS[options.name].train(site, Folder(site.spark, options.model))


def score(site: Deployment, options: argparse.Namespace) -> None:
    """Apply a saved model to the archive, and write the scores to a new Parquet folder."""
    MODELS[options.name].score(site, Folder(site.spark, options.model)).write.parquet(
        options.output
    )


def build_parser() -> argparse.ArgumentParser:
    """The command line: a deployment file, then a command with its own options."""
    parser = argparse.ArgumentParser(prog="dewline", description=__doc__)
    parser.add_argument("deployment", help="path of the deployment file")
    parser.set_defaults(dates=None)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Command, *arguments: tuple[str, dict]) -> None:
        subparser = commands.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for name, settings in arguments:
            subparser.add_argument(name, **settings)

    def one_of(names: dict) -> tuple[str, dict]:
        return "name", {
            "choices": names,
            "metavar": "name",
            "help": f"one of: {', '.join(names)}",
        }

    variant = "--variant", {
        "choices": VARIANTS,
        "default": "standard",
        "help": "the rules to publish by",
    }
    strict = "--strict", {
        "action": "store_true",
        "help": "end with an error at the first unreadable message",
    }
    output = "--output", {"required": True, "help": "a folder that does not exist yet"}
    model = "--model", {"required": True, "help": "the model's folder"}
    dates = "--dates", {
        "nargs": 2,
        "type": date.fromisoformat,
        "help": "the first and last date of readings to use",
    }
    into = "--into", {"required": True, "help": "the table's name"}
    query = "query", {"help": "a SELECT statement"}

    add(
        live,
        variant,
        strict,
        (
            "--sql",
            {"help": "publish the rows of a SELECT on closed_minutes and device_types"},
        ),
    )
    add(ingest)
    add(watch, query, into)
    add(stream, one_of(STREAMS))
    add(backfill, variant, dates)
    add(reconcile, variant, output, dates)
    add(
        retain,
        ("delivery", {"help": "a Parquet folder of readings"}),
        (
            "--number",
            {
                "type": int,
                "required": True,
                "help": "the delivery's number; a known one is not added again",
            },
        ),
        (
            "--days",
            {
                "type": int,
                "default": 2,
                "help": "the number of dates whose raw readings are kept",
            },
        ),
    )
    add(update, one_of(TABLES), dates)
    add(report, one_of(REPORTS), output, dates)
    add(validate, strict, output)
    add(replay, output, dates)
    add(sql, query, into, dates)
    add(train, one_of(MODELS), model, dates)
    add(score, one_of(MODELS), model, output, dates)
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the command; a mistake in the deployment or its data ends the process with a one-line message."""
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("dewline").setLevel(logging.INFO)
    try:
        site = Deployment.open(
            options.deployment, f"dewline {options.command.__name__}"
        )
        with logged_progress(site.spark):
            options.command(replace(site, dates=options.dates), options)
    except (
        BatchLimit,
        ConfigurationError,
        FileExistsError,
        SchemaMismatch,
        messages.UnreadableMessage,
    ) as error:
        raise SystemExit(f"dewline: {error}") from error
