"""DuckDB reference queries used to test the market data quality reports."""

EXPORT_DAY = "try_strptime(regexp_extract(export_date, '^[0-9]{8}$'), '%Y%m%d')::DATE"

SNAPSHOT_CALENDAR = """
WITH snapshots AS (
  SELECT feed, snapshot_date, count(*) AS offers FROM market_snapshots GROUP BY ALL),
days AS (
  SELECT unnest(generate_series(min(snapshot_date), max(snapshot_date) + 1, INTERVAL 1 DAY))::DATE
    AS run_date
  FROM snapshots),
feeds AS (SELECT feed FROM snapshots UNION SELECT feed FROM bonus_calculation_1)
SELECT f.feed, run_date,
  CASE run_date - snapshot_date WHEN 0 THEN 'current' WHEN 1 THEN 'fallback' ELSE 'missing' END
    AS status,
  snapshot_date, coalesce(offers, 0) AS offers,
  (SELECT count(*) FROM bonus_calculation_1 c WHERE c.feed = f.feed) AS calculations
FROM (SELECT feed, unnest((SELECT list(run_date) FROM days)) AS run_date FROM feeds) f
LEFT JOIN snapshots s ON s.feed = f.feed AND run_date - snapshot_date IN (0, 1)
QUALIFY row_number() OVER (PARTITION BY f.feed, run_date ORDER BY snapshot_date DESC) = 1
"""

SNAPSHOT_FRESHNESS = f"""
SELECT feed, snapshot_date, export_date, count(*) AS offers, count(DISTINCT (zip, city)) AS places,
  count(*) / sum(count(*)) OVER whole AS share, snapshot_date - {EXPORT_DAY} AS lag_days,
  count(export_date) OVER whole > 1 AS mixed_dates
FROM market_snapshots GROUP BY feed, snapshot_date, export_date
WINDOW whole AS (PARTITION BY feed, snapshot_date)
"""

RANKING_INTEGRITY = """
WITH ranks AS (
  SELECT feed, snapshot_date, zip, city, consumption, offer_rank, count(*) AS copies,
    count(DISTINCT (provider, tariff_name, price_sum_net)) AS versions,
    first(price_sum_net ORDER BY offer_id) AS price
  FROM market_snapshots GROUP BY ALL),
compared AS (
  SELECT *, lag(price IGNORE NULLS) OVER (
    PARTITION BY feed, snapshot_date, zip, city, consumption ORDER BY offer_rank) AS better_price
  FROM ranks)
SELECT feed, snapshot_date, zip, city, consumption, sum(copies)::BIGINT AS offers,
  offers - count(*) AS repeated_rows, count(*) FILTER (versions > 1) AS conflicting_ranks,
  greatest(max(offer_rank), 0) - count(*) FILTER (offer_rank > 0) AS missing_ranks,
  count(*) - count(price) AS unpriced_ranks,
  count(*) FILTER (price < better_price) AS price_inversions
FROM compared GROUP BY feed, snapshot_date, zip, city, consumption
HAVING repeated_rows + conflicting_ranks + missing_ranks + unpriced_ranks + price_inversions > 0
"""

OFFER_PRICE_ANOMALIES = """
SELECT * FROM (
  SELECT offer_id, feed, snapshot_date, zip, city, consumption, provider, price_sum_net,
    (basic_rate + kwh_sum - coalesce(nc_bonus, 0) - coalesce(i_bonus, 0))::DECIMAL(14, 2)
      AS expected_price,
    quantile_disc(price_sum_net, 0.5) OVER ranking AS median_price,
    (abs(price_sum_net - expected_price) > 0.01) IS TRUE AS sum_mismatch,
    count(*) OVER ranking >= 5
      AND (price_sum_net < 0.5 * median_price OR price_sum_net > 2 * median_price) AS outlier
  FROM market_snapshots WHERE price_sum_net IS NOT NULL
  WINDOW ranking AS (PARTITION BY feed, snapshot_date, zip, city, consumption))
WHERE sum_mismatch OR outlier
"""
