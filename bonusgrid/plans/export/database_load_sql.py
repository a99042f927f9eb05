"""DuckDB reference query for the expected database contents after a load."""

RESULTS_DATABASE_LOAD = """
SELECT bonuscalculation1_id, date_calculated, bonuscampaign_id, count(*) AS bands,
  count(DISTINCT (zip, city)) AS places, sum(nc)::DECIMAL(22, 2) AS nc_total,
  sum(ib)::DECIMAL(22, 2) AS ib_total
FROM bonus_results GROUP BY ALL
"""
