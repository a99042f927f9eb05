"""DuckDB reference queries for testing the individual ingestion steps."""

from bonusgrid.plans.ingest.lines_sql import CLASSIFICATION, LINES_CTE
from bonusgrid.plans.ingest.snapshots_sql import RANKED_OFFERS

DELIVERY_DAYS = """
SELECT archive_id, strftime(day, '%Y%m%d') AS today, strftime(day - 1, '%Y%m%d') AS yesterday
FROM (SELECT *, (received_at AT TIME ZONE 'Europe/Berlin')::DATE AS day FROM feed_archives)
"""

DELIVERY_FEEDS = """
SELECT archive_id, file_name[:-5] AS feed,
  if(contains(feed, 'Strom'), 'Strom', 'Gas') AS listed_commodity,
  if(feed[:5] = 'Strom', 'Strom', 'Gas') AS priced_commodity
FROM feed_archives
"""

HEADER_VARIANTS = f"""{LINES_CTE}
SELECT src_file, feed, snapshot_date, price_basis, needed AS needed_names,
  [coalesce(list_position(header, name), 0) FOR name IN needed] AS positions
FROM headers
"""

NORMALISED_DATES = f"""{LINES_CTE}
SELECT src_file, feed, snapshot_date, line_no, texts[14] AS delivered, export_date
FROM checked WHERE reason IS NULL
"""

UNIT_PRICES_IN_EURO = f"""{LINES_CTE}
SELECT src_file, feed, snapshot_date, line_no, cents, kwh_rate FROM checked WHERE reason IS NULL
"""

TYPED_OFFERS = f"""{LINES_CTE}
SELECT snapshot_date, feed, export_date, {CLASSIFICATION}, consumption, zip, city, households,
  offer_rank, provider, tariff_name, price_sum_net, basic_rate, kwh_sum, nc_bonus, i_bonus, kwh_rate
FROM checked WHERE reason IS NULL
"""

CLASSIFIED_OFFERS = f"""
SELECT *, {CLASSIFICATION} FROM (SELECT offer_id, feed FROM market_snapshots)
"""

FIRST_OFFERS = f"SELECT * FROM {RANKED_OFFERS}"

EXPORT_DATE_COUNTS = """
SELECT snapshot_date, feed, export_date, count(*) AS offers
FROM market_snapshots WHERE export_date IS NOT NULL GROUP BY ALL
"""

COMMODITY_OFFERS = "SELECT * FROM market_snapshots WHERE commodity = 'Strom'"

STORED_SNAPSHOTS = "SELECT * FROM market_snapshots"
