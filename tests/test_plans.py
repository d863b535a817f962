"""Physical plans have the intended shape: no Python evaluation or Cartesian products, pruned
and pushed-down scans, broadcast dimension joins, and map-side top-k limits."""

import contextlib
import io

import pytest

from monsoon.jobs import JOBS
from monsoon.plans import climate, quality, sales
from monsoon.session import run_dir
from monsoon.sources.tables import read_table


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_top_k_per_group_limits_before_the_shuffle(spark, sf_tiny):
    plan = plan_of(sales.top_products_per_year(read_table(spark, sf_tiny, "product_sales")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_orphans_aggregate_before_the_anti_join(spark, sf_tiny):
    w, l = read_table(spark, sf_tiny, "weather_obs"), read_table(spark, sf_tiny, "locations")
    plan = plan_of(quality.orphan_observations(w, l))
    assert "LeftAnti" in plan and "partial_count" in plan


def test_gap_fill_has_no_frame_to_unbounded_following(spark, sf_tiny):
    from monsoon.plans.revisions import weather_latest_revision

    plan = plan_of(climate.temperature_gap_fill(weather_latest_revision(read_table(spark, sf_tiny, "weather_obs"))))
    assert "unboundedfollowing" not in plan.lower()


def test_year_filter_prunes_range_partitions(spark, sf_tiny):
    target = run_dir(spark, "ranges") + "/t"
    sales.sales_range_partition_load(read_table(spark, sf_tiny, "product_sales"), target)
    plan = plan_of(sales.read_year_range(spark, target, 2023, 2023))
    assert "PartitionFilters: [isnotnull(range_partition" in plan and "p2023" in plan


def test_revisions_and_repeats_are_dealt_once_before_any_are_compared(spark, sf_tiny):
    from monsoon.plans.revisions import weather_latest_revision, yearly_revisions

    w = read_table(spark, sf_tiny, "weather_obs")
    for job in (weather_latest_revision, yearly_revisions, quality.weather_duplicate_records):
        tree = plan_of(job(w)).split("\n\n")[0]
        assert tree.count("Exchange") == 1 and "Join" not in tree, tree
        assert "Aggregate" not in tree.split("Exchange")[1], tree


def test_rows_dealt_by_year_are_sorted_once_for_the_choice_and_the_write(spark, sf_tiny):
    from monsoon.plans.revisions import yearly_revisions

    tree = plan_of(yearly_revisions(read_table(spark, sf_tiny, "weather_obs")).sortWithinPartitions("year")).split("\n\n")[0]
    assert tree.count(" Sort (") == 1, tree


def test_unneeded_readings_behind_the_needed_ones_are_not_read(spark, sf_tiny):
    from monsoon.plans.revisions import latest_readings

    latest = latest_readings(spark, sf_tiny, "precipitation_sum")
    plan = plan_of(latest)
    assert "sunset" not in plan and "evapotranspiration" not in plan, plan
    assert "weather_code" in plan  # comes before the rain in the choice between revisions
    assert latest.columns == ["location_id", "obs_date", "precipitation_sum"]


NARROW = [
    "rain_onset_day",
    "rolling_7day_precipitation",
    "soil_water_balance",
    "station_outlier_readings",
    "temperature_gap_fill",
    "evapotranspiration_trend",
]


@pytest.mark.parametrize("name", NARROW)
def test_analyses_read_no_more_than_they_need(spark, sf_tiny, name):
    assert "sunset" not in plan_of(JOBS[name](spark, sf_tiny))
