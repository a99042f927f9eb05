"""DuckDB reference queries for testing snapshot compaction and the rankings merge."""

RANKED_OFFERS = """(
  SELECT * FROM market_snapshots
  QUALIFY offer_id = min(offer_id) OVER (
    PARTITION BY feed, snapshot_date, zip, city, consumption, offer_rank))
"""

SNAPSHOT_STORE_COMPACTION = f"""
SELECT feed, snapshot_date, strftime(snapshot_date, '%Y%m%d_') || feed AS snapshot_name, input_rows,
  count(*) AS stored_rows, count(DISTINCT (zip, city)) AS places,
  sum(price_sum_net)::DECIMAL(22, 2) AS price_total
FROM {RANKED_OFFERS}
JOIN (SELECT feed, snapshot_date, count(*) AS input_rows FROM market_snapshots GROUP BY ALL)
  USING (feed, snapshot_date)
GROUP BY ALL
"""

CURRENT_RANKINGS_MERGE = f"""
SELECT feed, zip, city, consumption, offer_rank, snapshot_date, offer_id, provider, tariff_name,
  price_sum_net, min(snapshot_date) OVER series AS first_seen
FROM {RANKED_OFFERS}
WINDOW series AS (PARTITION BY feed, zip, city, consumption)
QUALIFY snapshot_date = max(snapshot_date) OVER series
"""
