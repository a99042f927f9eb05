"""DuckDB reference queries used to test the export steps."""

from bonusgrid.plans.export.job_sql import (
    ARCHIVE_PATH,
    CAMPAIGN_EXPORT,
    PUBLISHED_RESULTS,
    RECIPIENTS,
    SHEET_COLUMNS,
    SHEET_ROWS,
)
from bonusgrid.settings import SHEET_PREFIX

DISTINCT_RESULTS = "SELECT DISTINCT * FROM bonus_results"

CAMPAIGN_DATES = """
SELECT bonuscampaign_id, max(date_calculated) AS date_calculated FROM bonus_results GROUP BY ALL
"""

LATEST_RESULTS = f"SELECT * FROM {PUBLISHED_RESULTS}"

RESULTS_WITH_TARIFFS = f"""
SELECT r.*, t.* EXCLUDE (pid, consumption_from, consumption_until)
FROM {PUBLISHED_RESULTS} r JOIN tariffs_available t USING (pid)
"""

GERMAN_ROWS = f"""
SELECT bonuscampaign_id, {SHEET_COLUMNS}
FROM {PUBLISHED_RESULTS} r JOIN tariffs_available USING (pid)
"""

RESULTS_BY_SHEET = f"""
SELECT sheet, commodity, r.* FROM {PUBLISHED_RESULTS} r JOIN tariffs_available USING (pid)
JOIN (VALUES ('Strom'), ('Gas')) sheets (sheet) ON contains(commodity, sheet)
"""

SHEET_SIZES = f"""
SELECT bonuscampaign_id, sheet, count(*) AS row_count FROM ({SHEET_ROWS}) GROUP BY ALL
"""

PRINTED_DATES = f"""
SELECT bonuscampaign_id, pid, strftime(available_bonus_from, '%d.%m.%Y') AS valid_from,
  strftime(date_calculated, '%Y%m%d') AS calculated
FROM ({RESULTS_WITH_TARIFFS})
"""

PUBLISHED_NAMES = f"""
SELECT *, {ARCHIVE_PATH} AS archive_path, '{SHEET_PREFIX}_' || if(sheet = 'Strom', 'EPS', 'EPE')
  || strftime(date_calculated, '_%Y_öko_online_%d%m%Y.csv') AS member_name
FROM (SELECT *, unnest(['Strom', 'Gas']) AS sheet FROM ({CAMPAIGN_DATES}))
"""

# The exported files do not distinguish empty strings from nulls.
WRITTEN_SHEETS = f"""
SELECT * EXCLUDE (date_calculated) REPLACE (nullif(PLZ, '') AS PLZ, nullif(ORT, '') AS ORT,
  nullif(RECHNUNGSBZEICHNUNG, '') AS RECHNUNGSBZEICHNUNG, nullif(AGB, '') AS AGB,
  nullif(INTERNE_PRODUKTNUMMER, '') AS INTERNE_PRODUKTNUMMER)
FROM ({CAMPAIGN_EXPORT})
"""

RESULTS_IN_DATABASE = "SELECT * FROM bonus_results"

DEPARTMENT_RECIPIENTS = f"""
SELECT suffix, {RECIPIENTS}
FROM (SELECT suffix FROM bonus_calculation_1
      UNION SELECT suffix FROM app_users WHERE suffix IS NOT NULL)
LEFT JOIN app_users USING (suffix)
GROUP BY ALL
"""
