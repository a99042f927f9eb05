"""DuckDB reference queries used to test the competition reports."""

from bonusgrid.plans.calculation.job_sql import round_up_sql
from bonusgrid.plans.ingest.snapshots_sql import RANKED_OFFERS
from bonusgrid.settings import OWN_PROVIDER

_RANKING_KEY = "feed, snapshot_date, zip, city, consumption"
_IS_OWN_OFFER = f"provider = '{OWN_PROVIDER}'"
_IS_PRICED_COMPETITOR = (
    f"provider IS DISTINCT FROM '{OWN_PROVIDER}' AND price_sum_net IS NOT NULL"
)

OWN_MARKET_POSITION = f"""
SELECT {_RANKING_KEY}, count(*) AS offers, min(offer_rank) FILTER ({_IS_OWN_OFFER}) AS own_rank,
  first(price_sum_net ORDER BY offer_rank) FILTER ({_IS_OWN_OFFER}) AS own_price,
  min(offer_rank) FILTER ({_IS_PRICED_COMPETITOR}) AS rival_rank,
  first(provider ORDER BY offer_rank) FILTER ({_IS_PRICED_COMPETITOR}) AS rival_provider,
  first(price_sum_net ORDER BY offer_rank) FILTER ({_IS_PRICED_COMPETITOR}) AS rival_price,
  (own_price - rival_price)::DECIMAL(14, 2) AS price_gap
FROM {RANKED_OFFERS} GROUP BY {_RANKING_KEY}
"""

RANK_COST_CURVE = f"""
WITH compared AS (
  SELECT *, min(price_sum_net) FILTER ({_IS_OWN_OFFER}) OVER (PARTITION BY {_RANKING_KEY}) AS own_price
  FROM {RANKED_OFFERS}),
needs AS (
  SELECT *, {round_up_sql("greatest(0, own_price - price_sum_net)", "5")} AS need
  FROM compared WHERE own_price IS NOT NULL AND {_IS_PRICED_COMPETITOR})
SELECT feed, snapshot_date, consumption, offer_rank, count(*) AS rankings,
  count(*) FILTER (need = 0) AS already_matched, sum(n.households)::BIGINT AS households,
  max(need)::DECIMAL(14, 2) AS max_needed,
  sum(need * n.households)::DOUBLE / nullif(sum(n.households), 0) AS mean_needed
FROM needs n GROUP BY ALL
"""

PROVIDER_VISIBILITY = f"""
WITH weighted AS (
  SELECT *, max(households) OVER (PARTITION BY {_RANKING_KEY}) AS weight FROM {RANKED_OFFERS}),
totals AS (
  SELECT feed, snapshot_date, sum(weight) AS total
  FROM (SELECT DISTINCT {_RANKING_KEY}, weight FROM weighted) GROUP BY ALL),
listed AS (
  SELECT {_RANKING_KEY}, provider, weight, min(offer_rank) AS best
  FROM weighted WHERE provider IS NOT NULL GROUP BY ALL)
SELECT feed, snapshot_date, provider, count(*) AS rankings,
  count(*) FILTER (best = 1) AS first_places, count(*) FILTER (best <= 3) AS top3_places,
  avg(best) AS mean_rank,
  coalesce(sum(weight) FILTER (best <= 3), 0) / nullif(max(total), 0) AS top3_share
FROM listed JOIN totals USING (feed, snapshot_date) GROUP BY ALL
"""

TOWN_TOP_RIVALS = f"""
WITH listed AS (
  SELECT {_RANKING_KEY}, provider, min(offer_rank) AS best FROM {RANKED_OFFERS} GROUP BY ALL),
duels AS (
  SELECT r.city, r.provider, count(*) AS meetings, count(*) FILTER (r.best < o.best) AS wins
  FROM listed r JOIN listed o ON r.feed = o.feed AND r.snapshot_date = o.snapshot_date
    AND r.zip IS NOT DISTINCT FROM o.zip AND r.city IS NOT DISTINCT FROM o.city
    AND r.consumption = o.consumption
  WHERE o.{_IS_OWN_OFFER} AND r.provider <> o.provider GROUP BY ALL)
SELECT city,
  row_number() OVER (PARTITION BY city ORDER BY wins DESC, meetings, provider) AS rival_no,
  provider, meetings, wins
FROM duels WHERE wins > 0 QUALIFY rival_no <= 5
"""

FREQUENT_TOP_TARIFFS = """
SELECT commodity, provider, tariff_name,
  (sum(count(*)) OVER (PARTITION BY commodity))::BIGINT AS total_rows, count(*) AS estimated_rows
FROM market_snapshots WHERE offer_rank <= 3 AND provider IS NOT NULL AND tariff_name IS NOT NULL
GROUP BY commodity, provider, tariff_name QUALIFY 100 * estimated_rows >= total_rows
"""
