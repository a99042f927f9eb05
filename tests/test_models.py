"""Models must cover the expected rows, beat a naive baseline on holdout days, and avoid data leakage."""

import math
import statistics

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from bonusgrid.analytics.providers_sql import OVERNIGHT_MOVES
from bonusgrid.models.holdout import in_latest_snapshot
from bonusgrid.models.place_segments import (
    Segmentation,
    place_price_segments,
    segment_places,
)
from bonusgrid.models.price_forecast import (
    PriceForecaster,
    backtest_forecast,
    target_price_forecast,
)
from bonusgrid.models.rank_estimate import (
    RankEstimator,
    backtest_ranks,
    offer_rank_model,
)
from bonusgrid.models.repricing_risk import backtest_repricing, repricing_risk_model
from bonusgrid.operators.relational import union_all
from bonusgrid.plans.ingest.snapshots_sql import RANKED_OFFERS
from bonusgrid.sources.store import StoredTable
from bonusgrid.sources.tables import read_market
from tests.builders import YESTERDAY, make_df
from tests.comparison import assert_matches_sql, collect_row_counts, run_sql

HOLDOUT_FILTER = """snapshot_date = (
  SELECT max(snapshot_date) FROM market_snapshots m WHERE m.feed = t.feed)"""

FORECAST_CASES = f"""
FROM (SELECT feed, zip, city, consumption, snapshot_date, lag(price_sum_net) OVER (
        PARTITION BY feed, zip, city, consumption ORDER BY snapshot_date) AS previous_price,
        price_sum_net AS actual_price
      FROM {RANKED_OFFERS} WHERE offer_rank = 3 AND price_sum_net > 0) t
WHERE previous_price IS NOT NULL AND {HOLDOUT_FILTER}
"""
TRAINING_OFFERS = (
    f"FROM {RANKED_OFFERS} t WHERE price_sum_net IS NOT NULL AND NOT {HOLDOUT_FILTER}"
)
RANK_CASES = f"""
SELECT offer_id, feed, snapshot_date, zip, city, consumption, price_sum_net, offer_rank
FROM {RANKED_OFFERS} t
WHERE price_sum_net IS NOT NULL AND {HOLDOUT_FILTER} AND feed IN (SELECT feed {TRAINING_OFFERS})
"""
REPRICING_CASES = f"""
SELECT feed, zip, city, provider, snapshot_date, move <> 0 AS repriced
FROM {OVERNIGHT_MOVES} t WHERE {HOLDOUT_FILTER}
"""
LOCATION_PROFILES = """
SELECT zip, city, median(level) AS price_level, median(1 - lowest / middle) AS top_discount
FROM (SELECT *, middle / avg(middle) OVER (PARTITION BY feed, snapshot_date, consumption) AS level
      FROM (SELECT feed, snapshot_date, zip, city, consumption, min(price_sum_net) AS lowest,
              median(price_sum_net::DOUBLE) AS middle
            FROM market_snapshots WHERE price_sum_net > 0 GROUP BY ALL))
GROUP BY ALL
"""


def test_forecasts_cover_every_series_with_history(spark, awkward_dir):
    forecasts = target_price_forecast(spark, awkward_dir)
    assert assert_matches_sql(
        forecasts.drop("forecast_price", "low_price"), awkward_dir, FORECAST_CASES
    )
    assert all(
        0 < row.low_price <= row.forecast_price < math.inf
        for row in forecasts.collect()
    )


def test_forecast_error_is_within_tolerance_and_lower_bound_is_calibrated(
    spark, sample_dir, tmp_path
):
    rows = backtest_forecast(read_market(spark, sample_dir), str(tmp_path)).collect()
    error = sum(abs(float(row.actual_price) - row.forecast_price) for row in rows)
    assert error <= 1.1 * float(
        sum(abs(row.actual_price - row.previous_price) for row in rows)
    )
    assert (
        0.04
        <= statistics.mean(float(row.actual_price) < row.low_price for row in rows)
        <= 0.16
    )
    stored_errors = StoredTable(spark, f"{tmp_path}/errors").read().collect()
    assert sum(row.mean_error * row.series for row in stored_errors) == pytest.approx(
        error
    )


def test_forecaster_weights_feeds_smoothly_and_learns_large_price_changes(
    spark, tmp_path
):
    def fit_and_predict(**feeds: tuple[int, float]) -> dict[str, float]:
        train_df = union_all(
            spark.range(count).selectExpr(
                f"'{feed}' AS feed", "100D AS level", f"{100 * factor} AS actual_price"
            )
            for feed, (count, factor) in feeds.items()
        )
        predictions = PriceForecaster.fit(train_df, str(tmp_path)).predict(
            train_df.distinct()
        )
        return dict(predictions.select("feed", "forecast_price").collect())

    forecasts = fit_and_predict(
        still=(2000, 1), few=(5, 1.1), below=(499, 1.1), above=(500, 1.1)
    )
    assert (
        forecasts["still"]
        == 100
        < forecasts["few"]
        < 101
        < 108
        < forecasts["below"]
        < forecasts["above"]
        < 110
    )
    assert forecasts["above"] - forecasts["below"] < 0.01
    assert fit_and_predict(doubling=(10, 2))["doubling"] == pytest.approx(200, rel=1e-4)


def test_rank_estimates_cover_every_holdout_offer(spark, awkward_dir):
    estimates = offer_rank_model(spark, awkward_dir)
    assert assert_matches_sql(estimates.drop("predicted_rank"), awkward_dir, RANK_CASES)
    assert all(1 <= row.predicted_rank < math.inf for row in estimates.collect())


def test_rank_estimates_halve_median_baseline_error(spark, sample_dir):
    rows = offer_rank_model(spark, sample_dir).collect()
    median = run_sql(sample_dir, f"SELECT median(offer_rank) {TRAINING_OFFERS}")[0][
        0
    ].as_py()
    error = sum(abs(row.predicted_rank - row.offer_rank) for row in rows)
    assert error <= 0.5 * sum(abs(median - row.offer_rank) for row in rows)


def test_saved_rank_model_scores_seen_and_unseen_locations(spark, tmp_path):
    train_rows = [
        dict(offer_rank=rank, price_sum_net=400 + 100 * rank) for rank in (1, 2, 6)
    ]
    RankEstimator.fit(make_df(spark, "market_snapshots", *train_rows), str(tmp_path))
    seen_key_rows = [dict(price_sum_net=price) for price in (-1, 620, 5000)]
    unseen_key_rows = [
        dict(city=None, price_sum_net=1000),
        dict(consumption=1),
        dict(feed="other"),
    ]
    model = RankEstimator.load(spark, str(tmp_path))
    estimates = model.predict(
        make_df(spark, "market_snapshots", *seen_key_rows, *unseen_key_rows)
    )
    ranks = {row.offer_id: row.predicted_rank for row in estimates.collect()}
    assert ranks == {1: 1, 2: 2, 3: 6, 4: 6, 5: 3}


def test_repricing_risks_cover_every_holdout_observation(spark, awkward_dir):
    risks = repricing_risk_model(spark, awkward_dir)
    assert assert_matches_sql(risks.drop("probability"), awkward_dir, REPRICING_CASES)
    assert all(0 <= row.probability <= 1 for row in risks.collect())


def test_repricing_risks_beat_base_rate(spark, sample_dir):
    rows = repricing_risk_model(spark, sample_dir).collect()
    base_rate_sql = f"SELECT avg((move <> 0)::INT) FROM {OVERNIGHT_MOVES} t WHERE NOT {HOLDOUT_FILTER}"
    base_rate = run_sql(sample_dir, base_rate_sql)[0][0].as_py()
    error = sum((row.probability - row.repriced) ** 2 for row in rows)
    assert error <= 0.95 * sum((base_rate - row.repriced) ** 2 for row in rows)


def test_repricing_probability_defaults_to_half_without_training_data(spark, tmp_path):
    offers = [dict(kwh_rate="0.3"), dict(kwh_rate="0.3", snapshot_date=YESTERDAY)]
    (prediction,) = backtest_repricing(
        make_df(spark, "market_snapshots", *offers), str(tmp_path)
    ).collect()
    assert (prediction.repriced, prediction.probability) == (False, 0.5)


@pytest.mark.parametrize(
    ("backtest", "altered", "truth"),
    [
        (backtest_forecast, "price_sum_net", "actual_price"),
        (backtest_ranks, "offer_rank", "offer_rank"),
        (backtest_repricing, "kwh_rate", "repriced"),
    ],
)
def test_holdout_labels_do_not_leak_into_predictions(
    spark, awkward_dir, tmp_path, backtest, altered, truth
):
    market = read_market(spark, awkward_dir)
    factor = when(in_latest_snapshot(market), 3).otherwise(1)
    perturbed_market = market.withColumn(
        altered, (col(altered) * factor).cast(market.schema[altered].dataType)
    )
    before = backtest(market, f"{tmp_path}/a")
    after = backtest(perturbed_market, f"{tmp_path}/b")
    assert collect_row_counts(before) != collect_row_counts(after)
    assert collect_row_counts(before.drop(truth)) == collect_row_counts(
        after.drop(truth)
    )


def test_segments_have_low_variance_and_are_ordered_by_price_level(spark, data_dir):
    locations = place_price_segments(spark, data_dir)
    assert_matches_sql(locations.drop("segment"), data_dir, LOCATION_PROFILES)
    rows = np.array(
        locations.select("price_level", "top_discount", "segment").collect()
    )
    scaled_features = rows[:, :2] / rows[:, :2].std(axis=0)
    assert set(rows[:, 2]) == {1, 2, 3, 4}
    segments = [
        scaled_features[rows[:, 2] == segment_id] for segment_id in (1, 2, 3, 4)
    ]
    price_levels = [segment[:, 0].mean() for segment in segments]
    assert price_levels == sorted(price_levels)
    inertia = sum(len(segment) * segment.var(axis=0).sum() for segment in segments)
    assert inertia <= 0.55 * scaled_features.size


@pytest.mark.parametrize(
    "prices", [[500] * 3, [500, 500, 700, 900], [500] * 30 + [501, 502, 900]]
)
def test_low_cardinality_profiles_get_one_segment_each(spark, tmp_path, prices):
    offers = (
        dict(zip=str(n), city=str(price), price_sum_net=price)
        for n, price in enumerate(prices)
    )
    locations = segment_places(
        make_df(spark, "market_snapshots", *offers), str(tmp_path)
    )
    expected = {
        (str(price), segment_id)
        for segment_id, price in enumerate(sorted(set(prices)), 1)
    }
    assert set(collect_row_counts(locations, "city", "segment")) == expected
    assert collect_row_counts(
        Segmentation.load(spark, str(tmp_path)).assign(locations)
    ) == collect_row_counts(locations)
