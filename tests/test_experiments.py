"""Tests for random assignment, balance reports and lateness sketches."""

import math

import numpy as np
import pytest

from aislewise.plans import experiments
from aislewise.plans.experiments import snow, sql
from aislewise.plans.shared_sql import DAILY_TOTALS
from aislewise.plans.experiments.snow_effects import compute_arm_distributions
from aislewise.sources.tables import literal_table
from tests.comparison import to_pandas, collect_rows, query_to_pandas


def decile_tier(values, largest_first=True):
    deciles = np.nanquantile(values, np.arange(1, 10) / 10).round(9)
    rounded = values.to_numpy(float).round(9)[:, None]
    return 10 - (deciles < rounded if largest_first else deciles > rounded).sum(axis=1)


@pytest.fixture(scope="module")
def regions(spark, data_dir):
    assignment = to_pandas(
        experiments.region_rain_randomization(spark, data_dir), "place"
    )
    return assignment.merge(
        query_to_pandas(data_dir, sql.REGION_COVARIATES), how="outer"
    ).sort_values("place")


def test_regions_are_paired_by_tier(regions):
    assert regions.rain_tier.tolist() == decile_tier(regions.rain).tolist()
    assert regions.size_tier.tolist() == decile_tier(regions["size"]).tolist()
    assert (
        regions.loss_tier.tolist()
        == decile_tier(regions.lost_ratio, largest_first=False).tolist()
    )
    ranked = regions.assign(supply=-regions.supply_score).sort_values(
        ["rain_tier", "size_tier", "loss_tier", "supply"]
    )
    assert ranked.place.tolist() == list(range(1, 8))
    assert regions.groupby("block").treated.sum().tolist() == [1, 1, 1, 0]


def test_balance_report_matches_region_assignment(spark, data_dir, regions):
    report = to_pandas(
        experiments.experiment_balance_report(spark, data_dir)
    ).set_index("arm")
    treated = regions[regions.treated]
    ratios = query_to_pandas(
        data_dir,
        f"""
        SELECT sum(lost_demand) / sum(demand) AS ratio FROM {DAILY_TOTALS} JOIN zones USING (zone_id)
        WHERE region_id IN {tuple(treated.region_id)} AND local_date BETWEEN '2021-12-01' AND '2022-01-25'
        GROUP BY local_date
        """,
    ).ratio
    expected = [
        3,
        treated["size"].mean(),
        treated.rain.mean(),
        56,
        ratios.mean(),
        ratios.std(),
    ]
    assert report.loc["treatment"].tolist() == pytest.approx(expected)
    assert report.regions["control"] == 4


def test_tier_balance_counts_match_region_assignment(spark, data_dir, regions):
    counts = to_pandas(experiments.experiment_tier_balance(spark, data_dir))
    size_counts = (
        counts[(counts.covariate == "size_tier") & (counts.regions > 0)]
        .set_index(["treated", "tier"])
        .regions
    )
    assert len(counts) == 60
    assert (
        size_counts.to_dict()
        == regions.groupby(["treated", "size_tier"]).size().to_dict()
    )


def test_zones_form_blocks_of_three_and_rerun_skips_source_reads(
    spark, data_dir, tmp_path
):
    assigned = to_pandas(
        experiments.zone_snow_randomization(spark, data_dir, str(tmp_path)), "place"
    )
    zones = query_to_pandas(data_dir, sql.ZONE_SNOW_COVARIATES)
    zones = zones.assign(
        **{
            name: decile_tier(zones[measure])
            for name, measure in snow.TIER_MEASURES.items()
        }
    )
    sort_cols = ["response_class", *snow.TIER_MEASURES, "zone_id"]
    expected = zones[zones.snow_tier <= 8].sort_values(
        sort_cols, ascending=[name != "supply_tier" for name in sort_cols]
    )
    assert (
        assigned[sort_cols].to_numpy().tolist()
        == expected[sort_cols].to_numpy().tolist()
    )
    for _, block in assigned.groupby("block"):
        assert (~block.treated).sum() == (len(block) == 3)

    assert to_pandas(
        experiments.zone_snow_randomization(spark, "gone", str(tmp_path)), "place"
    ).equals(assigned)
    bins = to_pandas(
        experiments.zone_snow_arm_distributions(spark, data_dir).where(
            "measure = 'snow_days'"
        )
    )
    assert (
        bins.groupby("arm").arm_count.sum().tolist()
        == assigned.groupby("treated").size().tolist()
    )
    arms = to_pandas(experiments.zone_snow_balance_report(spark, data_dir), "arm")
    assert arms.mean_size.tolist() == pytest.approx(
        assigned.merge(zones).groupby("treated")["size"].mean().tolist()
    )


def test_arm_histograms_match_hand_computed_values(spark):
    zones = [
        (1, True, 499, 0),
        (2, True, 14_500, 10),
        (3, True, 14_501, 5),
        (4, False, 500, 1),
    ]
    zones_df = literal_table(
        spark, zones, "zone_id bigint, treated boolean, size bigint, snow_days bigint"
    )
    days_df = literal_table(
        spark,
        [(1, 0.2), (1, None), (2, 0.2), (9, 0.0)],
        "zone_id bigint, lost_delta double",
    )
    rows = collect_rows(compute_arm_distributions(zones_df, days_df))
    assert len(rows) == 2 * (29 + 10 + 10)
    assert ("control", "lost_delta", 10, 0.2, 0.2, 2, 0, 0.0) in rows
    assert sorted(row for row in rows if row[6]) == [
        ("control", "size", 2, 500.0, 1000.0, 1, 1, 1.0),
        ("control", "snow_days", 2, 1.0, 2.0, 1, 1, 1.0),
        ("treatment", "lost_delta", 10, 0.2, 0.2, 2, 2, 1.0),
        ("treatment", "size", 1, 0.0, 500.0, 1, 1, 1 / 3),
        ("treatment", "size", 29, 14_000.0, 14_500.0, 1, 1, 1 / 3),
        ("treatment", "snow_days", 1, 0.0, 1.0, 1, 1, 1 / 3),
        ("treatment", "snow_days", 6, 5.0, 6.0, 1, 1, 1 / 3),
        ("treatment", "snow_days", 10, 9.0, 10.0, 1, 1, 1 / 3),
    ]


def test_lateness_sketches_are_within_error_bounds(spark, data_dir):
    orders_by_zone = query_to_pandas(
        data_dir,
        """
        SELECT DISTINCT order_id, zone_id, user_id, epoch(delivered_at - window_ends_at) AS lateness
        FROM deliveries WHERE workflow_state = 'delivered' AND lateness IS NOT NULL
        """,
    ).groupby("zone_id")
    deciles = to_pandas(experiments.delivery_lateness_approx(spark, data_dir))
    assert len(deciles) == 9 * orders_by_zone.ngroups
    for row in deciles.itertuples():
        orders = orders_by_zone.get_group(row.zone_id)
        rank = row.decile / 10 * len(orders)
        assert row.orders == len(orders)
        assert (
            (orders.lateness < row.lateness).sum()
            <= math.ceil(rank) + 1
            <= (orders.lateness <= row.lateness).sum() + 2
        )
        assert row.customers == pytest.approx(orders.user_id.nunique(), rel=0.03)
