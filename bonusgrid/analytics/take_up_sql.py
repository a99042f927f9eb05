"""DuckDB reference query for testing the take-up report."""

from bonusgrid.plans.ingest.snapshots_sql import RANKED_OFFERS
from bonusgrid.settings import OWN_PROVIDER

TAKE_UP_BY_RANK = f"""
WITH listed AS (
  SELECT feed, snapshot_date, zip, city, consumption, max(households) AS households,
    min(offer_rank) FILTER (provider = '{OWN_PROVIDER}') AS own_rank
  FROM {RANKED_OFFERS} GROUP BY ALL),
placed AS (
  SELECT r.feed, own_rank FROM signups s JOIN listed r ON s.feed = r.feed
    AND signup_date = snapshot_date AND s.consumption IS NOT NULL
    AND s.zip IS NOT DISTINCT FROM r.zip AND s.city IS NOT DISTINCT FROM r.city
  QUALIFY row_number() OVER (
    PARTITION BY signup_id ORDER BY abs(s.consumption - r.consumption), r.consumption) = 1),
totals AS (
  SELECT feed, own_rank, count(households) AS rankings, sum(households)::BIGINT AS households,
    count(*) - count(households) AS signups
  FROM (FROM listed UNION ALL BY NAME FROM placed) GROUP BY ALL)
SELECT *, 1000 * signups / nullif(households, 0) AS take_up FROM totals
"""
