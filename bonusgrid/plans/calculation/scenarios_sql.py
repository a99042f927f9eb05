"""DuckDB reference queries for the what-if reports, running one full calculation per variant."""

from bonusgrid.plans.calculation.job_sql import calculation_stages
from bonusgrid.plans.calculation.scenarios import CAP_PERCENTS

BONUS_CAP_SCENARIOS = " UNION ALL ".join(
    f"""(WITH {calculation_stages(cap_factor=f"{percent / 100:.2f}")}
    SELECT bonuscalculation1_id, {percent}::BIGINT AS cap_percent, count(*) AS bands,
      count(DISTINCT (zip, city)) AS places, count(*) FILTER (offer_rank <= 3) AS top3_bands,
      sum(nc)::DECIMAL(22, 2) AS nc_total, sum(ib)::DECIMAL(22, 2) AS ib_total
    FROM chosen GROUP BY bonuscalculation1_id)""" for percent in CAP_PERCENTS
)


def _level_bonuses_sql(margin_operator: str, alias: str) -> str:
    return f"""(WITH {calculation_stages(margin_test=margin_operator)}
    SELECT DISTINCT bonuscalculation1_id, (pid, zip, city, consumption) AS level, needed AS {alias}
    FROM chosen)"""


MARGIN_POLICY_COMPARISON = f"""
SELECT bonuscalculation1_id, count(*) AS levels,
  count(*) FILTER (within_margin < spend_margin) AS cheaper_within_margin,
  count(*) FILTER (within_margin > spend_margin) AS dearer_within_margin,
  sum(spend_margin)::DECIMAL(22, 2) AS spend_margin_total,
  sum(within_margin)::DECIMAL(22, 2) AS within_margin_total
FROM {_level_bonuses_sql(">=", "spend_margin")}
JOIN {_level_bonuses_sql("<=", "within_margin")} USING (bonuscalculation1_id, level)
GROUP BY ALL
"""
