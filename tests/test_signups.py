from collections import Counter
from datetime import date

from pyspark.sql import functions as F

from bonusgrid.analytics.take_up import rankings_with_signups
from bonusgrid.models.signup_demand import DemandModel, backtest_demand
from bonusgrid.plans.settlement import upsert_signups
from bonusgrid.sources.store import StoredTable
from bonusgrid.sources.tables import read_market, read_signups
from tests.builders import TODAY, YESTERDAY, make_df
from tests.comparison import collect_row_counts


def test_signup_upsert_uses_effective_band_and_is_idempotent(spark, tmp_path):
    results = make_df(
        spark,
        "bonus_results",
        dict(date_calculated=YESTERDAY, nc=90),
        *[dict(consumption_until=2999)] * 2,
        dict(consumption_until=2999, nc=50, ib=50, bonuscampaign_id=9),
        dict(consumption_until=2999, nc=50, ib=50, bonuscampaign_id=8),
    )
    first_batch = [{}, dict(consumption=3000), dict(signup_date=YESTERDAY)]
    second_batch = [{}, dict(signup_id=4, signup_date=date(2024, 1, 13))]
    second_batch.append(dict(signup_id=5, consumption=None))
    for signups in (first_batch, second_batch):
        ledger = upsert_signups(
            make_df(spark, "signups", *signups), results, str(tmp_path)
        )
    assert collect_row_counts(
        ledger, "signup_id", "matches", "bonuscampaign_id", "nc"
    ) == Counter(
        [
            (1, 3, 8, 50),
            (2, 0, None, 0),
            (3, 1, 7, 90),
            (4, 0, None, 0),
            (5, 0, None, 0),
        ]
    )


def test_signup_matches_nearest_consumption_preferring_lower_on_ties(spark):
    market = make_df(
        spark, "market_snapshots", *(dict(consumption=n) for n in (1000, 2000, 9000))
    )
    signup_rows = [dict(consumption=n) for n in (-5, 1500, 1500, 1501, None)]
    signups = make_df(
        spark, "signups", *signup_rows, dict(feed=None), dict(signup_date=YESTERDAY)
    )
    assert collect_row_counts(
        rankings_with_signups(market, signups), "consumption", "signups"
    ) == Counter([(1000, 3), (2000, 1), (9000, 0)])


def test_demand_estimates_beat_flat_baseline_and_increase_at_top_rank(
    spark, sample_dir, tmp_path
):
    market = read_market(spark, sample_dir)
    signups = read_signups(spark, sample_dir)
    estimates = backtest_demand(market, signups, str(tmp_path))
    errors = StoredTable(spark, f"{tmp_path}/errors").read().collect()
    baseline_error = sum(row.squared_error_of_rate * row.rankings for row in errors)
    assert (
        sum(row.squared_error * row.rankings for row in errors) <= 0.7 * baseline_error
    )
    predicted_total, top_rank_total = (
        estimates.groupBy().sum("expected_signups", "expected_if_first").first()
    )
    assert 0 < predicted_total < top_rank_total
    rescored_df = DemandModel.load(spark, f"{tmp_path}/model").predict(
        estimates, "again"
    )
    assert rescored_df.filter("abs(again - expected_signups) > 1e-9").isEmpty()


def test_holdout_signups_do_not_leak_into_estimates(spark, tmp_path):
    offers = [
        dict(snapshot_date=YESTERDAY),
        {},
        dict(city=None, provider="OWN"),
        dict(feed="new"),
    ]
    market = make_df(spark, "market_snapshots", *offers)
    signups = make_df(spark, "signups", *[dict(signup_date=YESTERDAY)] * 3, *[{}] * 40)
    estimates = backtest_demand(market, signups, str(tmp_path))
    rounded = estimates.select(
        "city", "snapshot_date", "signups", F.round("expected_signups", 1)
    )
    assert collect_row_counts(rounded) == Counter(
        [("Müden", TODAY, 40, 3), (None, TODAY, 0, 3)]
    )
