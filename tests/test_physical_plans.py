"""Regression tests for physical plan properties that matter at scale and are easy to break by accident."""

import re
from datetime import date
from functools import partial
from unittest.mock import patch

import pytest

from dewline import schemas
from dewline.functions.clock import utc_date
from dewline.operators.cleaning import zero_filled
from dewline.operators.metrics import compute_window_metrics
from dewline.plans import (
    climate,
    faults,
    lateness,
    messages,
    minutes,
    series,
    sketches,
    summaries,
)
from dewline.sources.tables import FleetDataset, read_days, overwrite_date_partitions
from dewline.variants import VARIANTS
from tests.fleets import create_df, make_reading


@pytest.fixture
def plan_of(capsys):
    """Provide a function that returns a DataFrame's formatted physical plan as text."""

    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def fleet(spark, odd_fleet):
    return FleetDataset(spark, odd_fleet)


def extract_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize("variant", VARIANTS)
def test_minute_metrics_use_one_pruned_scan_one_shuffle_and_no_python_udfs(
    fleet, plan_of, variant
):
    plan = plan_of(
        VARIANTS[variant].rounded(compute_window_metrics(zero_filled(fleet.readings())))
    )
    assert (
        extract_operators(plan).count("Scan")
        == extract_operators(plan).count("Exchange")
        == 1
    )
    assert "PushedFilters: [IsNotNull(event_time)]" in plan
    assert "arrived_at" not in plan
    assert "Python" not in plan


@pytest.mark.parametrize(
    "report",
    [
        faults.find_excursions,
        faults.find_gaps,
        faults.find_spikes,
        faults.find_stuck,
        lateness.delay_profiles,
        minutes.compare_variants,
        series.trailing_hours,
        series.weight_by_time,
        summaries.daily_trends,
        summaries.summarise_days,
    ],
)
def test_non_skewed_devices_are_shuffled_once(fleet, plan_of, report):
    assert extract_operators(plan_of(report(fleet.readings()))).count("Exchange") == 1


@pytest.mark.parametrize(
    "report",
    [series.fill_gaps, series.smooth, climate.dew_margins, climate.kinetic_means],
)
def test_readings_are_partially_aggregated_before_first_shuffle(fleet, plan_of, report):
    operators = extract_operators(plan_of(report(fleet.readings())))
    assert operators[operators.index("Exchange") - 1] == "HashAggregate"


def test_date_range_read_prunes_partitions(spark, fleet, folder, plan_of):
    overwrite_date_partitions(
        fleet.readings().withColumn("event_date", utc_date("event_time")),
        folder.path,
        "event_date",
    )
    plan = plan_of(read_days(spark, folder.path, date(2025, 3, 30), date(2025, 3, 31)))
    assert re.search(r"PartitionFilters: .*event_date#\d+ >= 2025-03-30", plan)
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(event_time", plan)


def test_payload_is_parsed_once(fleet, plan_of):
    plan = plan_of(messages.decode_valid_messages(fleet.messages()))
    assert plan.count("from_json(") == 1
    assert "Exchange" not in extract_operators(plan)


def test_top_n_per_group_limit_is_applied_before_shuffle(fleet, plan_of):
    plan = plan_of(summaries.rank_warmest(fleet.readings(), fleet.device_types()))
    assert re.search(r"row_number\(\), \d+, Partial", plan)


@pytest.mark.parametrize(
    ("module", "report"),
    [
        (sketches, partial(sketches.sample_strata, size=10)),
        (lateness, lambda df, _: lateness.find_late_readings(df)),
    ],
)
def test_selective_queries_filter_readings_before_sorting(spark, module, report):
    readings_df = create_df(
        spark,
        [
            make_reading(n % 20, f"10:{n // 1200:02}:{n // 20 % 60:02}")
            for n in range(6000)
        ],
    )
    with patch.object(module, "in_order", wraps=module.in_order) as mock_in_order:
        report(readings_df, create_df(spark, [], schemas.DEVICE_TYPES))
    assert mock_in_order.call_args.args[0].count() <= 300
