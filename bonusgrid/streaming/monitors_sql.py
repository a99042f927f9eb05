"""DuckDB reference queries for the final state of the live tables, used by the tests."""

from bonusgrid.analytics.market_quality_sql import EXPORT_DAY
from bonusgrid.settings import OWN_PROVIDER

STREAM_MARKET_LEADERS = f"""
SELECT feed, zip, city, consumption, snapshot_date, offer_id, offer_rank, provider, tariff_name,
  price_sum_net
FROM market_snapshots WHERE price_sum_net IS NOT NULL AND provider IS DISTINCT FROM '{OWN_PROVIDER}'
QUALIFY row_number() OVER (PARTITION BY feed, zip, city, consumption
  ORDER BY snapshot_date DESC, offer_rank, offer_id) = 1
"""

STREAM_OWN_RANK_ALERTS = f"""
SELECT feed, snapshot_date, zip, city, consumption, lag(snapshot_date) OVER days AS previous_date,
  if(own_rank <= 3, 'regained', 'lost') AS alert, lag(own_rank) OVER days AS previous_rank, own_rank
FROM (SELECT feed, snapshot_date, zip, city, consumption,
        min(offer_rank) FILTER (provider = '{OWN_PROVIDER}') AS own_rank
      FROM market_snapshots GROUP BY ALL)
WINDOW days AS (PARTITION BY feed, zip, city, consumption ORDER BY snapshot_date)
QUALIFY previous_date IS NOT NULL AND ((own_rank <= 3) IS TRUE) <> ((previous_rank <= 3) IS TRUE)
"""

STREAM_ROLLING_PRICES = f"""
SELECT feed, consumption, day - back AS window_start, day - back + 2 AS window_end,
  count(*) AS offers, count(*) FILTER (day < snapshot_date) AS stale_offers,
  min(price_sum_net) AS min_price, max(price_sum_net) AS max_price, avg(price_sum_net) AS mean_price
FROM (SELECT *, coalesce({EXPORT_DAY}, snapshot_date) AS day, unnest([0, 1, 2]) AS back
      FROM market_snapshots WHERE offer_rank <= 3 AND price_sum_net IS NOT NULL)
GROUP BY ALL
"""

STREAM_BILLING_USAGE = """
SELECT suffix AS department_responsible, date_calculated, count(*) AS amount,
  count(DISTINCT bonuscalculation1_id) AS calculations, sum(nc + ib)::DECIMAL(22, 2) AS bonus_total
FROM bonus_results LEFT JOIN bonus_calculation_1 USING (bonuscalculation1_id) GROUP BY ALL
"""
