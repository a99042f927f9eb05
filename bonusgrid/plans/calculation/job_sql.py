"""DuckDB reference implementation of the calculation, evaluated per offer and used by tests."""

from collections.abc import Sequence
from datetime import date

from bonusgrid.functions.dates import days_between
from bonusgrid.settings import BACKFILL_PERIOD, OWN_PROVIDER, RUN_DATE, RUN_TIME

AVAILABLE = f"DATE '{RUN_DATE}' BETWEEN available_bonus_from AND available_bonus_until"

OPEN_AREAS = f"""(
  SELECT * FROM area_assignment
  JOIN (SELECT DISTINCT area_collection, commodity FROM area_definition
        WHERE {AVAILABLE} AND commodity IS NOT NULL) USING (area_collection))
"""


def down(value: str, step: str = "abssteps") -> str:
    return f"(({value}) - (((({value}) % {step}) + {step}) % {step}))"


def round_up_sql(value: str, step: str = "abssteps") -> str:
    return f"(-{down(f'-({value})', step)})"


def calculation_stages(
    days: Sequence[date] = (RUN_DATE,),
    margin_test: str = ">=",
    market_table: str = "market_snapshots",
    cap_factor: str = "1",
) -> str:
    """Build the common table expressions from `runs` to `bands`."""
    date_literals = ", ".join(f"DATE '{day}'" for day in days)
    net_margin = """maxamortisation * (gross_margin - costmodelinternal_pa - costmodelprovision_pa)
        - costmodelinternal_oneoff - costmodelprovision_oneoff"""
    total_limit = (
        f"least(own_price * max_bonus_sum_percentage, max_bonus_sum_abs) * {cap_factor}"
    )
    nc_limit = f"own_price * max_bonus_nc_percentage * {cap_factor}"
    return f"""
runs AS (
  SELECT c.*, CASE WHEN starts_with(feed, 'Strom') THEN 'Strom' ELSE 'Gas' END AS commodity,
    (SELECT max(m.snapshot_date) FROM {market_table} m WHERE m.feed = c.feed
       AND m.snapshot_date BETWEEN date_calculated - 1 AND date_calculated) AS snapshot_date
  FROM (SELECT *, unnest([{date_literals}]) AS date_calculated FROM bonus_calculation_1) c),
first_offers AS (
  SELECT * FROM {market_table}
  QUALIFY row_number() OVER (
    PARTITION BY feed, snapshot_date, zip, city, consumption, offer_rank ORDER BY offer_id) = 1),
competitors AS (
  SELECT r.*, zip, city, consumption, offer_rank, price_sum_net, provider, tariff_name
  FROM runs r JOIN first_offers USING (feed, snapshot_date)
  WHERE provider IS DISTINCT FROM '{OWN_PROVIDER}'),
matched AS (
  SELECT DISTINCT bonuscalculation1_id, date_calculated, bonuscampaign_id, costmodelprovision_name,
    pid, o.zip, o.city, area_type, consumption, offer_rank, price_sum_net, provider, o.tariff_name,
    consumption_until AS tariff_until,
    (basicrate + consumption * kwhrate)::DECIMAL(20, 6) AS own_price,
    (basicrate_margin + consumption * kwhrate_margin)::DECIMAL(20, 6) AS gross_margin
  FROM competitors o
  JOIN area_assignment a ON a.zip IS NOT DISTINCT FROM o.zip AND a.city IS NOT DISTINCT FROM o.city
  JOIN tariffs_available t ON t.area_collection = a.area_collection
    AND t.tariff_name = product_ext_name AND t.commodity = o.commodity
  WHERE consumption BETWEEN consumption_from AND consumption_until
    AND date_calculated BETWEEN t.available_bonus_from AND t.available_bonus_until
    AND EXISTS (SELECT 1 FROM area_definition d
      WHERE d.area_collection = a.area_collection AND d.commodity = o.commodity
        AND date_calculated BETWEEN d.available_bonus_from AND d.available_bonus_until)),
run_costs AS (
  SELECT bonuscalculation1_id, date_calculated, costmodelinternal_oneoff, costmodelinternal_pa
  FROM runs JOIN cost_model_internal USING (costmodelinternal_name)
  WHERE date_calculated
    BETWEEN costmodelinternal_bonus_validfrom AND costmodelinternal_bonus_validuntil
  QUALIFY row_number() OVER (PARTITION BY bonuscalculation1_id, date_calculated ORDER BY
    costmodelinternal_bonus_validfrom DESC, costmodelinternal_oneoff, costmodelinternal_pa) = 1),
finished AS (
  SELECT * FROM runs SEMI JOIN run_costs USING (bonuscalculation1_id, date_calculated)
  WHERE snapshot_date IS NOT NULL),
banded AS (
  SELECT * FROM matched m
  LEFT JOIN LATERAL (
    SELECT r.* EXCLUDE (bonuscalculation1_id, area_type, consumption_from, consumption_until),
      consumption_from AS rule_from, consumption_until AS rule_until
    FROM bonus_calculation_2_market r
    WHERE r.bonuscalculation1_id = m.bonuscalculation1_id AND consumption_until >= m.consumption
      AND (r.area_type IS NOT DISTINCT FROM m.area_type OR r.bonuscalculation1_id NOT IN (
        SELECT bonuscalculation1_id FROM bonus_calculation_2_market WHERE area_type IS NOT NULL))
    ORDER BY consumption_until, consumption_from, abssteps, max_bonus_sum_percentage,
      max_bonus_sum_abs, max_bonus_nc_percentage, max_bonus_nc_abs, min_bonus_ib_abs,
      max_bonus_ib_abs, highest_rank, lowest_rank, maxamortisation
    LIMIT 1) ON true
  LEFT JOIN LATERAL (
    SELECT costmodelprovision_oneoff, costmodelprovision_pa,
      consumption_from AS commission_from, consumption_until AS commission_until
    FROM cost_model_provision p
    WHERE p.costmodelprovision_name = m.costmodelprovision_name
      AND consumption_until >= m.consumption AND m.date_calculated
        BETWEEN costmodelprovision_bonus_validfrom AND costmodelprovision_bonus_validuntil
    ORDER BY consumption_until, consumption_from, costmodelprovision_oneoff, costmodelprovision_pa
    LIMIT 1) ON true),
ruled AS (
  SELECT *, {down(total_limit)} AS total_cap,
    least({down(nc_limit)}, max_bonus_nc_abs * {cap_factor}) AS nc_cap,
    least(nc_cap + max_bonus_ib_abs * {cap_factor}, total_cap) AS sum_cap,
    {down(f"greatest(0, {net_margin})")} AS margin_cap
  FROM banded JOIN run_costs USING (bonuscalculation1_id, date_calculated)
  WHERE abssteps > 0),
capped AS (
  SELECT DISTINCT bonuscalculation1_id, date_calculated, bonuscampaign_id, pid, zip, city,
    consumption, offer_rank, price_sum_net, provider, tariff_name, tariff_until, own_price,
    abssteps, min_bonus_ib_abs, max_bonus_ib_abs, highest_rank, lowest_rank, nc_cap, sum_cap,
    margin_cap
  FROM ruled),
candidates AS (
  SELECT *, {round_up_sql("greatest(0, own_price - price_sum_net)")}::DECIMAL(12, 2) AS needed,
    least(greatest(needed - {round_up_sql("min_bonus_ib_abs")}, 0), nc_cap) AS first_nc,
    {round_up_sql("needed - first_nc")}::DECIMAL(12, 2) AS ib,
    (needed - ib)::DECIMAL(12, 2) AS nc,
    min(offer_rank) OVER (
      PARTITION BY bonuscalculation1_id, date_calculated, pid, zip, city, consumption) AS top_rank
  FROM (SELECT DISTINCT * EXCLUDE (highest_rank) FROM capped
        WHERE own_price - sum_cap <= price_sum_net AND offer_rank >= highest_rank)),
shortlisted AS (
  SELECT * FROM candidates WHERE offer_rank = top_rank
  UNION
  SELECT * FROM candidates WHERE offer_rank <= lowest_rank AND needed {margin_test} margin_cap),
chosen AS (
  SELECT * FROM shortlisted
  QUALIFY rank() OVER (PARTITION BY bonuscalculation1_id, date_calculated, pid, zip, city,
    consumption ORDER BY needed, offer_rank) = 1),
bands AS (
  SELECT pid, zip, city, consumption AS consumption_from,
    coalesce(lead(consumption) OVER (PARTITION BY bonuscalculation1_id, date_calculated, pid, zip,
      city ORDER BY consumption, tariff_until, nc, ib) - 1, tariff_until) AS consumption_until,
    nc, ib, bonuscampaign_id, bonuscalculation1_id, date_calculated
  FROM chosen)
"""


WITH_STAGES = f"WITH {calculation_stages()}"

BONUS_CALCULATION = f"{WITH_STAGES} SELECT * FROM bands"

BONUS_CALCULATION_WITHIN_MARGIN = (
    f"WITH {calculation_stages(margin_test='<=')} SELECT * FROM bands"
)

BONUS_BACKFILL = f"""
WITH {calculation_stages(days_between(RUN_DATE - BACKFILL_PERIOD, RUN_DATE))} SELECT * FROM bands
"""

REPLACED_RESULTS = """
SELECT * FROM bonus_results ANTI JOIN finished USING (bonuscalculation1_id, date_calculated)
UNION ALL
SELECT * FROM bands
"""

BONUS_RESULTS_REPLACE = f"{WITH_STAGES} {REPLACED_RESULTS}"

BILLING_APPEND = f"""{WITH_STAGES}
SELECT TIMESTAMP '{RUN_DATE} {RUN_TIME:%H:%M:%S}' AS inserted, suffix AS department_responsible,
  'bonuscalculation ' || bonuscalculation1_id AS billing_name,
  (SELECT count(*) FROM bands b WHERE b.bonuscalculation1_id = f.bonuscalculation1_id) AS amount
FROM finished f
"""
