"""DuckDB reference queries for testing the price level reports."""

from bonusgrid.plans.ingest.snapshots_sql import RANKED_OFFERS

MARKET_PRICE_ROLLUP = " UNION ALL ".join(
    f"""
    SELECT feed, snapshot_date, consumption, '{level}' AS area_level, {code} AS area_code,
      count(*) AS offers, count(DISTINCT provider) AS providers, min(price_sum_net) AS min_price,
      avg(price_sum_net) AS mean_price, median(price_sum_net::DOUBLE) AS median_price,
      avg(coalesce(nc_bonus, 0) + coalesce(i_bonus, 0)) AS mean_bonus
    FROM {RANKED_OFFERS} WHERE price_sum_net IS NOT NULL GROUP BY ALL
    """
    for level, code in [
        ("district", "zip[:2]"),
        ("zone", "zip[:1]"),
        ("country", "NULL::VARCHAR"),
    ]
)

RANK_PRICE_CURVES = f"""
SELECT feed, snapshot_date, zip, city, offer_rank, count(*) AS points,
  min(consumption) AS min_consumption, max(consumption) AS max_consumption,
  regr_slope(price_sum_net, consumption) AS unit_price,
  regr_intercept(price_sum_net, consumption)
    + unit_price * (min_consumption + max_consumption) / 2 AS mid_price
FROM {RANKED_OFFERS} WHERE price_sum_net IS NOT NULL
GROUP BY feed, snapshot_date, zip, city, offer_rank HAVING points >= 2
"""
