"""DuckDB reference query for the daily change set: the difference of two full calculations."""

from datetime import timedelta

from bonusgrid.plans.calculation.job_sql import calculation_stages
from bonusgrid.settings import RUN_DATE

BONUS_INCREMENTAL_UPDATE = f"""
WITH {calculation_stages([RUN_DATE - timedelta(days=1), RUN_DATE])}
SELECT bonuscalculation1_id, pid, zip, city, consumption_from, consumption_until, nc, ib,
  sum(CASE WHEN date_calculated = DATE '{RUN_DATE}' THEN 1 ELSE -1 END)::BIGINT AS copies_delta
FROM bands
WHERE bonuscalculation1_id IN (
  SELECT bonuscalculation1_id FROM finished WHERE date_calculated = DATE '{RUN_DATE}')
GROUP BY ALL HAVING copies_delta <> 0
"""
