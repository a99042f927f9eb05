"""DuckDB reference query for testing the sign-up bonus settlement."""

SIGNUP_BONUS_SETTLEMENT = """
WITH in_force AS (
  SELECT signup_date, bonuscampaign_id, max(date_calculated) AS date_calculated
  FROM (SELECT DISTINCT signup_date FROM signups)
  JOIN bonus_results ON date_calculated <= signup_date GROUP BY ALL),
bands AS (
  SELECT DISTINCT * FROM bonus_results JOIN in_force USING (bonuscampaign_id, date_calculated))
SELECT signup_id, s.signup_date, s.pid, count(b.pid) OVER (PARTITION BY signup_id) AS matches,
  bonuscampaign_id, bonuscalculation1_id, date_calculated,
  coalesce(b.nc, 0)::DECIMAL(12, 2) AS nc, coalesce(b.ib, 0)::DECIMAL(12, 2) AS ib
FROM signups s LEFT JOIN bands b ON s.signup_date = b.signup_date AND s.pid = b.pid
  AND s.zip IS NOT DISTINCT FROM b.zip AND s.city IS NOT DISTINCT FROM b.city
  AND consumption BETWEEN consumption_from AND consumption_until
QUALIFY row_number() OVER (PARTITION BY signup_id ORDER BY date_calculated DESC, b.nc + b.ib DESC,
  b.ib DESC, bonuscampaign_id, bonuscalculation1_id) = 1
"""
