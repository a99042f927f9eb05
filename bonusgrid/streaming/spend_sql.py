"""DuckDB reference query for campaign spend, used by the tests."""

from bonusgrid.plans.settlement_sql import SIGNUP_BONUS_SETTLEMENT

STREAM_CAMPAIGN_SPEND = f"""
SELECT bonuscampaign_id, signup_date, count(*) AS signups,
  sum(nc)::DECIMAL(22, 2) AS nc_total, sum(ib)::DECIMAL(22, 2) AS ib_total,
  (sum(sum(nc + ib)) OVER (PARTITION BY bonuscampaign_id ORDER BY signup_date))::DECIMAL(22, 2)
    AS spend_to_date
FROM ({SIGNUP_BONUS_SETTLEMENT}) GROUP BY bonuscampaign_id, signup_date
"""
