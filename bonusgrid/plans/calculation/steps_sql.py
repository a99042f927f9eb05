"""DuckDB reference queries used to test the calculation steps."""

from bonusgrid.plans.calculation.job_sql import (
    BONUS_CALCULATION,
    BONUS_RESULTS_REPLACE,
    OPEN_AREAS,
    WITH_STAGES,
    down,
    round_up_sql,
)
from bonusgrid.settings import RUN_DATE

_OFFER = "consumption, offer_rank, price_sum_net"
_OWN_PRICE = "own_price::DECIMAL(18, 6) AS own_price"
_RULE = "area_type, rule_until, abssteps, highest_rank, lowest_rank"
_HAS_AREA_TYPE_RULE = """bonuscalculation1_id IN (
  SELECT bonuscalculation1_id FROM bonus_calculation_2_market WHERE area_type IS NOT NULL)"""

_RUNS = f"""(
  SELECT *, if(starts_with(feed, 'Strom'), 'Strom', 'Gas') AS commodity,
    DATE '{RUN_DATE}' AS date_calculated
  FROM bonus_calculation_1)
"""


def _cast_to_money(*columns: str) -> str:
    return ", ".join(f"{name}::DECIMAL(12, 2) AS {name}" for name in columns)


def _select_distinct_matches(columns: str, source: str) -> str:
    return f"""{WITH_STAGES}
    SELECT DISTINCT bonuscalculation1_id, pid, zip, city, {_OFFER}, {columns} FROM {source}"""


RULES_OF_RUNS = f"""
SELECT DISTINCT bonuscalculation1_id, date_calculated, r.* EXCLUDE (bonuscalculation1_id)
FROM {_RUNS} JOIN bonus_calculation_2_market r USING (bonuscalculation1_id)
"""

TARIFFS_OF_RUNS = f"""
SELECT date_calculated, bonuscalculation1_id, pid, area_collection, basicrate,
  basicrate_margin, kwhrate, kwhrate_margin, consumption_from, consumption_until
FROM {_RUNS} JOIN tariffs_available USING (commodity)
WHERE tariff_name = product_ext_name
  AND date_calculated BETWEEN available_bonus_from AND available_bonus_until
"""

INTERNAL_COSTS_OF_RUNS = f"""
SELECT date_calculated, bonuscalculation1_id, c.* EXCLUDE (costmodelinternal_name)
FROM {_RUNS} JOIN cost_model_internal c USING (costmodelinternal_name)
WHERE date_calculated
  BETWEEN costmodelinternal_bonus_validfrom AND costmodelinternal_bonus_validuntil
"""

APPLIED_COSTS_OF_RUNS = f"""
SELECT DISTINCT ON (date_calculated, bonuscalculation1_id) date_calculated, bonuscalculation1_id,
  costmodelinternal_oneoff, costmodelinternal_pa
FROM ({INTERNAL_COSTS_OF_RUNS})
ORDER BY costmodelinternal_bonus_validfrom DESC, costmodelinternal_oneoff, costmodelinternal_pa
"""

COMMISSIONS_OF_RUNS = f"""
SELECT date_calculated, bonuscalculation1_id, consumption_from, consumption_until,
  costmodelprovision_oneoff, costmodelprovision_pa
FROM {_RUNS} JOIN cost_model_provision USING (costmodelprovision_name)
WHERE date_calculated
  BETWEEN costmodelprovision_bonus_validfrom AND costmodelprovision_bonus_validuntil
"""

RESULTS_WITH_VALID_TARIFFS = """
SELECT r.*, available_bonus_from, available_bonus_until
FROM bonus_results r JOIN tariffs_available USING (pid)
WHERE date_calculated BETWEEN available_bonus_from AND available_bonus_until
"""

AREAS_ON_SALE = (
    f"SELECT area_collection, zip, city, area_type, commodity FROM {OPEN_AREAS}"
)

SNAPSHOTS_IN_USE = f"""{WITH_STAGES}
SELECT bonuscalculation1_id, snapshot_date, feed, nullif(count(offer_id), 0) AS offers
FROM runs LEFT JOIN market_snapshots USING (snapshot_date, feed) GROUP BY ALL
"""

OFFERS_IN_USE = f"""{WITH_STAGES}
SELECT snapshot_date, feed, zip, city, provider, {_OFFER}
FROM market_snapshots SEMI JOIN runs USING (snapshot_date, feed)
"""

COMPETING_OFFERS = f"""{WITH_STAGES}
SELECT DISTINCT snapshot_date, feed, zip, city, {_OFFER} FROM competitors
"""

OFFERS_IN_AREAS = f"""{WITH_STAGES}
SELECT DISTINCT snapshot_date, feed, o.zip, o.city, {_OFFER}, area_collection, area_type
FROM competitors o JOIN {OPEN_AREAS} a ON a.commodity = o.commodity
  AND a.zip IS NOT DISTINCT FROM o.zip AND a.city IS NOT DISTINCT FROM o.city
"""

OFFERS_WITH_TARIFF = _select_distinct_matches("tariff_until", "matched")

OFFERS_WITH_OWN_PRICE = _select_distinct_matches(_OWN_PRICE, "matched")

OFFERS_WITH_COMMON_RULE = _select_distinct_matches(
    _RULE, f"banded WHERE NOT {_HAS_AREA_TYPE_RULE}"
)

OFFERS_WITH_AREA_RULE = _select_distinct_matches(
    _RULE, f"banded WHERE {_HAS_AREA_TYPE_RULE}"
)

OFFERS_WITH_INTERNAL_COST = _select_distinct_matches(
    "costmodelinternal_oneoff, costmodelinternal_pa",
    "matched JOIN run_costs USING (bonuscalculation1_id)",
)

OFFERS_WITH_COMMISSION = _select_distinct_matches(
    "commission_until, costmodelprovision_oneoff, costmodelprovision_pa", "banded"
)

OFFERS_WITH_TOTAL_CAP = _select_distinct_matches(
    f"{_OWN_PRICE}, {_cast_to_money('total_cap')}", "ruled"
)

OFFERS_WITH_NEW_CUSTOMER_CAP = _select_distinct_matches(
    f"{_OWN_PRICE}, {_cast_to_money('nc_cap')}", "ruled"
)

OFFERS_WITH_COMBINED_CAP = _select_distinct_matches(
    _cast_to_money("total_cap", "nc_cap", "max_bonus_ib_abs", "sum_cap"), "ruled"
)

OFFERS_WITH_MARGIN_CAP = _select_distinct_matches(
    f"gross_margin::DECIMAL(18, 6) AS gross_margin, {_cast_to_money('margin_cap')}",
    "ruled",
)

REACHABLE_OFFERS = _select_distinct_matches(
    f"{_OWN_PRICE}, {_cast_to_money('sum_cap')}",
    "capped WHERE own_price - sum_cap <= price_sum_net",
)

ALLOWED_OFFERS = _select_distinct_matches(
    "highest_rank", "capped WHERE offer_rank >= highest_rank"
)

CANDIDATE_BANDS = f"""{WITH_STAGES}
SELECT bonuscalculation1_id, pid, zip, city, consumption AS consumption_from, offer_rank,
  price_sum_net, tariff_until AS consumption_until, {_OWN_PRICE}, abssteps, min_bonus_ib_abs,
  max_bonus_ib_abs, lowest_rank, {_cast_to_money("nc_cap", "sum_cap", "margin_cap")}
FROM candidates
"""

NEEDED_BONUSES = _select_distinct_matches(f"{_OWN_PRICE}, needed", "candidates")

SPLIT_BONUSES = _select_distinct_matches(
    "needed, first_nc::DECIMAL(12, 2) AS nc, ib", "candidates"
)

COVERING_BONUSES = _select_distinct_matches(
    "needed, (first_nc + ib)::DECIMAL(14, 2) AS granted",
    "candidates WHERE granted >= needed",
)

LEVEL_MINIMUMS = f"""{WITH_STAGES}
SELECT bonuscalculation1_id, pid, zip, city, consumption, min(offer_rank) AS offer_rank,
  min(needed) AS needed
FROM candidates GROUP BY ALL
"""

BEST_RANKED_CANDIDATES = _select_distinct_matches(
    "needed", "candidates WHERE offer_rank = top_rank"
)

ALTERNATIVE_CANDIDATES = _select_distinct_matches(
    _cast_to_money("needed", "margin_cap"),
    "candidates WHERE offer_rank <= lowest_rank AND needed >= margin_cap",
)

SHORTLISTED_CANDIDATES = _select_distinct_matches("needed", "shortlisted")

CHEAPEST_CANDIDATES = _select_distinct_matches("needed", "chosen")

REBALANCED_BONUSES = _select_distinct_matches("needed, nc, ib", "chosen")

CLOSED_BANDS = f"""{WITH_STAGES}
SELECT pid, zip, city, consumption_from, consumption_until, bonuscalculation1_id FROM bands
"""

STAMPED_RESULTS = BONUS_CALCULATION

HISTORY_WITH_NEW_RUNS = BONUS_RESULTS_REPLACE

OFFERS_BY_CONSUMPTION = """
SELECT consumption, offer_id, row_number() OVER (ORDER BY consumption, offer_id) AS position
FROM market_snapshots
"""

BAND_POSITIONS = """
SELECT DISTINCT date_calculated, bonuscalculation1_id, pid, zip, city, consumption_from,
  dense_rank() OVER (PARTITION BY date_calculated, bonuscalculation1_id, pid, zip, city
    ORDER BY consumption_from) AS position
FROM bonus_results
"""

PRICES_ROUNDED_UP = f"""
SELECT offer_id, price_sum_net, {round_up_sql("price_sum_net", "2.5")}::DECIMAL(18, 2) AS rounded
FROM market_snapshots
"""

PRICES_ROUNDED_DOWN = f"""
SELECT offer_id, price_sum_net, {down("price_sum_net", "2.5")}::DECIMAL(18, 2) AS rounded
FROM market_snapshots
"""

BONUS_EXTREMES = """
SELECT offer_id, least(nc_bonus, i_bonus) AS smaller, greatest(nc_bonus, i_bonus) AS larger,
  least(greatest(i_bonus, 0), basic_rate) AS basic_rate_paid
FROM market_snapshots
"""
