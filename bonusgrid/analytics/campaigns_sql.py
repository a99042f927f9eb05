"""DuckDB reference queries used to test the campaign reports."""

from bonusgrid.plans.export.job_sql import PUBLISHED_RESULTS
from bonusgrid.plans.ingest.snapshots_sql import RANKED_OFFERS
from bonusgrid.settings import OWN_PROVIDER

RANK_AFTER_BONUS = f"""
WITH rankings AS (
  SELECT feed, snapshot_date, zip, city, consumption, list(price_sum_net) AS prices
  FROM (FROM {RANKED_OFFERS} QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY feed))
  WHERE price_sum_net IS NOT NULL AND provider IS DISTINCT FROM '{OWN_PROVIDER}' GROUP BY ALL),
last_runs AS (
  FROM bonus_results
  QUALIFY date_calculated = max(date_calculated) OVER (PARTITION BY bonuscalculation1_id)),
priced AS (
  SELECT bonuscalculation1_id, pid, r.zip, r.city, consumption, snapshot_date, prices,
    min(basicrate + consumption * kwhrate)::DECIMAL(18, 6) AS own_price,
    max(nc + ib)::DECIMAL(14, 2) AS bonus
  FROM last_runs b JOIN bonus_calculation_1 c USING (bonuscalculation1_id)
  JOIN tariffs_available USING (pid)
  JOIN rankings r ON r.feed = c.feed AND r.zip IS NOT DISTINCT FROM b.zip
    AND r.city IS NOT DISTINCT FROM b.city
  WHERE consumption BETWEEN b.consumption_from AND b.consumption_until
    AND snapshot_date BETWEEN available_bonus_from AND available_bonus_until
  GROUP BY ALL)
SELECT * EXCLUDE (prices), 1 + len([p FOR p IN prices IF p < own_price]) AS rank_before,
  1 + len([p FOR p IN prices IF p < own_price - bonus]) AS rank_after
FROM priced WHERE own_price IS NOT NULL
"""

BONUS_PAYBACK = """
SELECT bonuscalculation1_id, date_calculated, pid, zip, city, consumption_from,
  (nc + ib)::DECIMAL(14, 2) AS bonus,
  (gross_margin - costmodelinternal_pa - costmodelprovision_pa)::DECIMAL(18, 6) AS yearly_margin,
  (bonus + costmodelinternal_oneoff + costmodelprovision_oneoff)::DECIMAL(14, 2) AS upfront_cost,
  CASE WHEN yearly_margin > 0 THEN upfront_cost::DOUBLE / yearly_margin::DOUBLE END AS payback_years
FROM (FROM bonus_results LEFT JOIN bonus_calculation_1 USING (bonuscalculation1_id)) r
LEFT JOIN LATERAL (
  SELECT basicrate_margin + r.consumption_from * kwhrate_margin AS gross_margin
  FROM tariffs_available t
  WHERE t.pid = r.pid AND r.date_calculated BETWEEN available_bonus_from AND available_bonus_until
  ORDER BY 1 LIMIT 1) ON true
LEFT JOIN LATERAL (
  SELECT costmodelinternal_oneoff, costmodelinternal_pa FROM cost_model_internal c
  WHERE c.costmodelinternal_name = r.costmodelinternal_name AND r.date_calculated
    BETWEEN costmodelinternal_bonus_validfrom AND costmodelinternal_bonus_validuntil
  ORDER BY costmodelinternal_bonus_validfrom DESC, 1, 2 LIMIT 1) ON true
LEFT JOIN LATERAL (
  SELECT costmodelprovision_oneoff, costmodelprovision_pa FROM cost_model_provision c
  WHERE c.costmodelprovision_name = r.costmodelprovision_name
    AND c.consumption_until >= r.consumption_from AND r.date_calculated
      BETWEEN costmodelprovision_bonus_validfrom AND costmodelprovision_bonus_validuntil
  ORDER BY c.consumption_until, c.consumption_from, 1, 2 LIMIT 1) ON true
"""

_WITH_HOUSEHOLDS = f"""
WITH published AS (
  SELECT *, coalesce((SELECT max(households) FROM market_snapshots m
    WHERE m.zip IS NOT DISTINCT FROM r.zip AND m.city IS NOT DISTINCT FROM r.city), 0) AS homes
  FROM {PUBLISHED_RESULTS} r)
"""

CAMPAIGN_BONUS_SUMMARY = f"""{_WITH_HOUSEHOLDS}
SELECT bonuscampaign_id, bonuscalculation1_id, date_calculated, count(*) AS bands,
  count(*) FILTER (nc + ib = 0) AS zero_bands, count(DISTINCT (zip, city)) AS places,
  list_sum([place[3] FOR place IN list(DISTINCT (zip, city, homes))])::BIGINT AS households,
  avg(nc) AS mean_nc, avg(ib) AS mean_ib, max(nc + ib)::DECIMAL(14, 2) AS max_bonus
FROM published GROUP BY bonuscampaign_id, date_calculated, ROLLUP (bonuscalculation1_id)
"""

CAMPAIGN_BUDGET_CURVE = f"""{_WITH_HOUSEHOLDS},
places AS (
  SELECT bonuscampaign_id, zip, city, max(nc + ib)::DECIMAL(14, 2) AS bonus, homes AS households,
    (bonus * homes)::DECIMAL(38, 2) AS exposure
  FROM published GROUP BY bonuscampaign_id, zip, city, homes)
SELECT *, row_number() OVER curve AS place_no,
  (sum(households) OVER curve)::BIGINT AS running_households,
  sum(exposure) OVER curve AS running_exposure
FROM places
WINDOW curve AS (PARTITION BY bonuscampaign_id ORDER BY bonus, households DESC, zip, city)
"""
