"""DuckDB reference queries used to test the export job."""

from bonusgrid.settings import SALES_ORGANISATION

PUBLISHED_RESULTS = """(
  SELECT * FROM bonus_results
  QUALIFY date_calculated = max(date_calculated) OVER (PARTITION BY bonuscampaign_id))
"""

SHEET_COLUMNS = f"""
  zip AS PLZ, city AS ORT, commodity AS Sparte, tariff_name AS RECHNUNGSBZEICHNUNG,
  pid AS INTERNE_PRODUKTNUMMER, strftime(available_bonus_from, '%d.%m.%Y') AS PREIS_GUELTIG_AB,
  r.consumption_from AS Stufe_ab, r.consumption_until AS Stufe_bis, kwhrate AS Arbeitspreis_HT,
  NULL::VARCHAR AS ARBEITSPREIS_NT_NETTO, basicrate AS Grundpreis, nc AS Jahresbonus,
  NULL::VARCHAR AS FREIMENGE_EINMALIG, '{SALES_ORGANISATION}' AS VERTRIEBSGESELLSCHAFT,
  ib AS SOFORTBONUS, tac_id AS AGB
"""

SHEET_ROWS = f"""
SELECT bonuscampaign_id, date_calculated, sheet, {SHEET_COLUMNS}
FROM {PUBLISHED_RESULTS} r JOIN tariffs_available USING (pid)
JOIN (VALUES ('Strom'), ('Gas')) sheets (sheet) ON contains(commodity, sheet)
"""

ARCHIVE_PATH = """
  'KampagnenID_' || bonuscampaign_id || strftime(date_calculated, '/Bonustabellen_%Y%m%d.zip')
"""

CAMPAIGN_EXPORT = rf"""
SELECT * FROM ({SHEET_ROWS})
QUALIFY bool_and(regexp_full_match(
  concat(PLZ, ORT, Sparte, RECHNUNGSBZEICHNUNG, INTERNE_PRODUKTNUMMER, AGB),
  '[\x00-\x7F\xA0-\xFF€‚ƒ„…†‡ˆ‰Š‹ŒŽ‘’“”•–—˜™š›œžŸ]*')) OVER (PARTITION BY bonuscampaign_id)
"""

RECIPIENTS = """
  coalesce(string_agg(email_canonical, ', ' ORDER BY email_canonical), '') AS recipients,
  count(email_canonical) AS recipient_count
"""

EXPORT_NOTIFICATIONS = f"""
SELECT bonuscampaign_id, suffix, date_calculated, {ARCHIVE_PATH} AS archive_path, {RECIPIENTS}
FROM (SELECT DISTINCT bonuscampaign_id, suffix, date_calculated
      FROM bonus_calculation_1 JOIN {PUBLISHED_RESULTS} USING (bonuscampaign_id))
LEFT JOIN app_users USING (suffix)
GROUP BY ALL
"""
