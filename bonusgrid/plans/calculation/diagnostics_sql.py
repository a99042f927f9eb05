"""DuckDB reference queries used by the tests to validate the calculation's diagnostic reports."""

from bonusgrid.plans.calculation.job_sql import WITH_STAGES

OFFER_TARIFF_MATCH = f"""{WITH_STAGES}
SELECT bonuscalculation1_id, pid, zip, city, area_type, consumption, offer_rank, price_sum_net,
  tariff_until, own_price::DECIMAL(18, 6) AS own_price, gross_margin::DECIMAL(18, 6) AS gross_margin
FROM matched
"""

BONUS_CAPS = f"""{WITH_STAGES}
SELECT bonuscalculation1_id, pid, zip, city, consumption, offer_rank, price_sum_net, tariff_until,
  own_price::DECIMAL(18, 6) AS own_price, abssteps, min_bonus_ib_abs, max_bonus_ib_abs,
  highest_rank, lowest_rank, nc_cap::DECIMAL(12, 2) AS nc_cap, sum_cap::DECIMAL(12, 2) AS sum_cap,
  margin_cap::DECIMAL(12, 2) AS margin_cap
FROM capped
"""

BONUS_TARGET_OFFERS = f"""{WITH_STAGES}
SELECT bonuscalculation1_id, pid, zip, city, consumption, offer_rank, provider, tariff_name,
  price_sum_net, own_price::DECIMAL(18, 6) AS own_price, margin_cap::DECIMAL(12, 2) AS margin_cap,
  needed, nc, ib,
  (needed > margin_cap) IS TRUE AS over_margin,
  (needed > sum_cap) IS TRUE AS over_sum_cap,
  (offer_rank > lowest_rank) IS TRUE AS below_lowest_rank,
  (ib < min_bonus_ib_abs OR ib > max_bonus_ib_abs) IS TRUE AS ib_outside_limits
FROM chosen
"""

UNREACHABLE_LEVELS = f"""{WITH_STAGES},
levels AS (
  SELECT bonuscalculation1_id, pid, zip, city, consumption, count(DISTINCT offer_rank) AS ranks,
    (min(own_price - sum_cap - price_sum_net) FILTER (offer_rank >= highest_rank))::DECIMAL(18, 6)
      AS shortfall,
    count(*) FILTER (offer_rank >= highest_rank) AS allowed
  FROM capped GROUP BY ALL)
SELECT * EXCLUDE (allowed),
  CASE WHEN allowed = 0 THEN 'no_allowed_rank' WHEN shortfall IS NULL THEN 'missing_value'
    ELSE 'cap_too_low' END AS reason
FROM levels WHERE (shortfall <= 0) IS NOT TRUE
"""

RULE_BAND_COVERAGE = f"""{WITH_STAGES}
SELECT bonuscalculation1_id, area_type, consumption, count(*) AS matched_rows,
  count(DISTINCT (zip, city)) AS places, rule_until,
  CASE WHEN rule_until IS NULL THEN 'none' WHEN rule_from <= consumption THEN 'inside'
    ELSE 'borrowed' END AS rule_state,
  commission_until,
  CASE WHEN commission_until IS NULL THEN 'none' WHEN commission_from <= consumption THEN 'inside'
    ELSE 'borrowed' END AS commission_state
FROM banded GROUP BY ALL
"""


def _count(source: str, predicate: str = "true") -> str:
    same_calculation = "s.bonuscalculation1_id = r.bonuscalculation1_id"
    return f"(SELECT count(*) FROM {source} s WHERE {same_calculation} AND {predicate})"


_SNAPSHOT_ROWS = """(SELECT count(*) FROM market_snapshots m
  WHERE m.feed = r.feed AND m.snapshot_date = r.snapshot_date)"""
_REACHABLE = "own_price - sum_cap <= price_sum_net"

CALCULATION_FUNNEL = f"""{WITH_STAGES}
SELECT bonuscalculation1_id, {_SNAPSHOT_ROWS} AS snapshot_rows,
  {_count("competitors")} AS competitor_rows,
  {_count("matched")} AS matched_rows,
  {_count("capped")} AS ruled_rows,
  {_count("capped", _REACHABLE)} AS reachable_rows,
  {_count("capped", f"{_REACHABLE} AND offer_rank >= highest_rank")} AS allowed_rows,
  {_count("bands")} AS result_rows
FROM runs r
"""

CALCULATION_PREFLIGHT = f"""{WITH_STAGES},
figures AS (
  SELECT bonuscalculation1_id, commodity, snapshot_date, {_SNAPSHOT_ROWS} AS offers,
    {_count("(SELECT DISTINCT * FROM bonus_calculation_2_market)")} AS rules,
    {_count("bonus_calculation_2_market", "area_type IS NOT NULL")} > 0 AS by_area_type,
    (SELECT count(*) FROM tariffs_available t
     WHERE t.tariff_name = product_ext_name AND t.commodity = r.commodity
       AND date_calculated BETWEEN available_bonus_from AND available_bonus_until) AS tariffs,
    (SELECT count(*) FROM cost_model_internal c
     WHERE c.costmodelinternal_name = r.costmodelinternal_name AND date_calculated BETWEEN
       costmodelinternal_bonus_validfrom AND costmodelinternal_bonus_validuntil) AS internal_costs,
    (SELECT count(*) FROM cost_model_provision c
     WHERE c.costmodelprovision_name = r.costmodelprovision_name AND date_calculated BETWEEN
       costmodelprovision_bonus_validfrom AND costmodelprovision_bonus_validuntil
    ) AS commission_bands,
    (SELECT count(DISTINCT (zip, city))
     FROM area_assignment JOIN area_definition d USING (area_collection)
     WHERE d.commodity = r.commodity
       AND date_calculated BETWEEN available_bonus_from AND available_bonus_until) AS places
  FROM runs r)
SELECT *, CASE WHEN snapshot_date IS NULL THEN 'no_snapshot'
  WHEN internal_costs = 0 THEN 'no_internal_cost' WHEN rules = 0 THEN 'no_rules'
  WHEN tariffs = 0 THEN 'no_tariffs' WHEN places = 0 THEN 'no_places' ELSE 'ready' END AS status
FROM figures
"""
