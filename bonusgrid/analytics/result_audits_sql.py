"""DuckDB reference queries for testing the bonus result audits."""

from bonusgrid.plans.export.job_sql import PUBLISHED_RESULTS

_LISTING_KEY = "bonuscalculation1_id, date_calculated, pid, zip, city"

RESULT_BAND_AUDIT = f"""
WITH bands AS (
  SELECT {_LISTING_KEY}, consumption_from AS low, consumption_until AS high, count(*) AS copies
  FROM bonus_results GROUP BY ALL),
bounds AS (
  SELECT *, unnest([low, high + 1]) AS bound, unnest([1, -1]) * (low <= high)::INT AS change,
    unnest([true, false]) AS is_start
  FROM bands),
stretches AS (
  SELECT *, sum(change) OVER upwards AS depth, lead(bound) OVER upwards - bound AS width FROM bounds
  WINDOW upwards AS (PARTITION BY {_LISTING_KEY}, low <= high ORDER BY bound))
SELECT {_LISTING_KEY}, (sum(copies) FILTER (is_start))::BIGINT AS bands,
  bands - count(*) FILTER (is_start) AS repeated_bands,
  count(*) FILTER (is_start AND low > high) AS inverted_bands,
  coalesce(sum(width) FILTER (depth > 1), 0)::BIGINT AS overlap_kwh,
  coalesce(sum(width) FILTER (depth = 0 AND low <= high), 0)::BIGINT AS gap_kwh
FROM stretches GROUP BY {_LISTING_KEY}
HAVING repeated_bands + inverted_bands + overlap_kwh + gap_kwh > 0
"""

BONUS_BAND_COMPACTION = f"""
WITH bands AS (
  SELECT *, dense_rank() OVER (ORDER BY bonuscampaign_id, {_LISTING_KEY}, nc, ib) AS group_no
  FROM bonus_results WHERE consumption_from <= consumption_until),
starts AS (
  SELECT DISTINCT group_no, consumption_from AS start FROM bands b
  WHERE NOT EXISTS (SELECT 1 FROM bands o WHERE o.group_no = b.group_no
    AND b.consumption_from - 1 BETWEEN o.consumption_from AND o.consumption_until))
SELECT pid, zip, city, start AS consumption_from, max(consumption_until) AS consumption_until,
  nc, ib, bonuscampaign_id, bonuscalculation1_id, date_calculated, count(*) AS source_rows
FROM bands b ASOF JOIN starts s ON b.group_no = s.group_no AND b.consumption_from >= start
GROUP BY ALL
"""

BONUS_RUN_CHANGES = f"""
WITH runs AS (
  SELECT *, lag(date_calculated) OVER (PARTITION BY bonuscalculation1_id ORDER BY date_calculated)
    AS previous_date
  FROM (SELECT DISTINCT bonuscalculation1_id, date_calculated FROM bonus_results)
  QUALIFY previous_date IS NOT NULL),
bands AS (
  SELECT bonuscalculation1_id AS id, date_calculated AS day,
    {{'pid': pid, 'zip': zip, 'city': city, 'consumption_from': consumption_from}} AS band,
    consumption_until AS until, nc, ib
  FROM bonus_results
  QUALIFY row_number() OVER (PARTITION BY {_LISTING_KEY}, consumption_from
    ORDER BY consumption_until DESC, nc DESC, ib DESC) = 1),
compared AS (
  SELECT bonuscalculation1_id, date_calculated, band, previous_date,
    CASE WHEN o.id IS NULL THEN 'added' WHEN n.id IS NULL THEN 'removed' ELSE 'changed' END
      AS change_kind,
    o.until AS old_until, n.until AS new_until, o.nc AS old_nc, n.nc AS new_nc,
    o.ib AS old_ib, n.ib AS new_ib
  FROM (FROM runs JOIN bands ON id = bonuscalculation1_id AND day = previous_date) o
  FULL JOIN (FROM runs JOIN bands ON id = bonuscalculation1_id AND day = date_calculated) n
    USING (bonuscalculation1_id, date_calculated, previous_date, band))
SELECT bonuscalculation1_id, date_calculated, band.*,
  * EXCLUDE (bonuscalculation1_id, date_calculated, band)
FROM compared WHERE (old_until, old_nc, old_ib) IS DISTINCT FROM (new_until, new_nc, new_ib)
"""

EXPORT_RECONCILIATION = """
WITH dated AS (
  SELECT *, max(date_calculated) OVER (PARTITION BY bonuscampaign_id, bonuscalculation1_id)
      AS last_run,
    max(date_calculated) OVER (PARTITION BY bonuscampaign_id) AS campaign_date
  FROM bonus_results QUALIFY date_calculated = last_run),
known AS (
  SELECT pid, count(*) FILTER (contains(commodity, 'Strom'))
    + count(*) FILTER (contains(commodity, 'Gas')) AS lines
  FROM tariffs_available GROUP BY pid),
classed AS (
  SELECT *, CASE WHEN last_run < campaign_date THEN 'stale' WHEN lines IS NULL THEN 'unknown'
    WHEN lines = 0 THEN 'no_sheet' ELSE 'exported' END AS class
  FROM dated LEFT JOIN known USING (pid))
SELECT bonuscampaign_id, bonuscalculation1_id, last_run, campaign_date, count(*) AS result_rows,
  count(*) FILTER (class = 'stale') AS stale_rows,
  count(*) FILTER (class = 'unknown') AS unknown_pid_rows,
  count(*) FILTER (class = 'no_sheet') AS no_sheet_rows,
  count(*) FILTER (class = 'exported') AS exported_rows,
  coalesce(sum(lines) FILTER (class = 'exported'), 0)::BIGINT AS sheet_rows
FROM classed GROUP BY ALL
"""

CAMPAIGN_CONFLICTS = f"""
WITH published AS (SELECT DISTINCT * FROM {PUBLISHED_RESULTS}),
pairs AS (
  SELECT a.pid, a.zip, a.city, a.bonuscalculation1_id AS calculation_a,
    b.bonuscalculation1_id AS calculation_b,
    greatest(a.consumption_from, b.consumption_from) AS low,
    least(a.consumption_until, b.consumption_until) AS high,
    abs(a.nc + a.ib - b.nc - b.ib) AS difference
  FROM published a JOIN published b ON a.pid = b.pid AND a.zip IS NOT DISTINCT FROM b.zip
    AND a.city IS NOT DISTINCT FROM b.city AND a.bonuscalculation1_id < b.bonuscalculation1_id
  WHERE a.nc <> b.nc OR a.ib <> b.ib)
SELECT pid, zip, city, calculation_a, calculation_b, count(*) AS conflicts, min(low) AS first_kwh,
  max(high) AS last_kwh, max(difference)::DECIMAL(14, 2) AS max_difference
FROM pairs WHERE low <= high GROUP BY ALL
"""
