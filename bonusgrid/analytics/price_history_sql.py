"""DuckDB reference queries for testing the price history reports."""

_OFFER_KEY = "zip, city, consumption, provider, tariff_name"

# One row per offer and snapshot date of its feed, including dates when the offer is not listed.
_WITH_TIMELINES = f"""
WITH days AS (SELECT DISTINCT feed, snapshot_date FROM market_snapshots),
listed AS (
  SELECT *, dense_rank() OVER (ORDER BY feed, {_OFFER_KEY}) AS offer_no FROM market_snapshots
  QUALIFY offer_id = min(offer_id) OVER (PARTITION BY feed, snapshot_date, {_OFFER_KEY})),
timelines AS (
  SELECT o.*, price_sum_net AS new_price, offer_rank AS new_rank, households,
    lag(o.snapshot_date) OVER life AS previous_date, lag(price_sum_net) OVER life AS old_price,
    lag(offer_rank) OVER life AS old_rank, lead(o.snapshot_date) OVER life IS NULL AS is_last
  FROM (SELECT * FROM (SELECT DISTINCT offer_no, feed, {_OFFER_KEY} FROM listed)
        JOIN days USING (feed)) o
  LEFT JOIN listed l USING (offer_no, snapshot_date)
  WINDOW life AS (PARTITION BY o.offer_no ORDER BY o.snapshot_date))
"""

OFFER_CHANGES = f"""{_WITH_TIMELINES}
SELECT feed, snapshot_date, {_OFFER_KEY}, previous_date,
  CASE WHEN old_rank IS NULL THEN 'entered' WHEN new_rank IS NULL THEN 'left' ELSE 'repriced' END
    AS change_kind,
  old_price, new_price, old_rank, new_rank
FROM timelines
WHERE previous_date IS NOT NULL
  AND ((old_rank IS NULL) <> (new_rank IS NULL) OR old_price IS DISTINCT FROM new_price)
"""

MARKET_PRICE_INDEX = f"""{_WITH_TIMELINES},
ratios AS (
  SELECT feed, snapshot_date, count(*) FILTER (matched) AS matched_offers,
    (sum(new_price * households) FILTER (matched))::DOUBLE
      / (sum(old_price * households) FILTER (matched))::DOUBLE AS price_ratio
  FROM (SELECT *, old_price > 0 AND new_price > 0 AND households > 0 AS matched FROM timelines)
  GROUP BY ALL)
SELECT *, 100 * product(coalesce(price_ratio, 1)) OVER (PARTITION BY feed ORDER BY snapshot_date)
  AS price_index
FROM ratios
"""

OFFER_PRICE_HISTORY = f"""{_WITH_TIMELINES},
numbered AS (
  SELECT *, count(*) FILTER (old_rank IS NULL OR old_price IS DISTINCT FROM new_price)
    OVER (PARTITION BY offer_no ORDER BY snapshot_date) AS period_no
  FROM timelines WHERE new_rank IS NOT NULL)
SELECT feed, {_OFFER_KEY}, min(snapshot_date) AS valid_from, max(snapshot_date) AS valid_until,
  new_price AS price_sum_net, count(*) AS snapshots, min(new_rank) AS best_rank,
  bool_or(is_last) AS is_current
FROM numbered GROUP BY feed, {_OFFER_KEY}, period_no, new_price
"""
