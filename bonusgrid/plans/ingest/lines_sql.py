"""DuckDB reference queries for testing the ingestion of standalone CSV files."""

from bonusgrid.plans.ingest.feed_format import FIELDS, GROSS_MARKER

_HEADERS = [field.header for field in FIELDS]
_COLUMNS = [field.column for field in FIELDS]
_QUOTED_FIELD_PATTERN = r"""'(?s)^"((?:[^"]|"")*)"?(.*)$'"""


def _parse_integer_sql(position: int) -> str:
    return f"try_cast(regexp_extract(texts[{position}], '^-?[0-9]+$') AS BIGINT)"


def _parse_decimal_sql(position: int, scale: int = 2) -> str:
    digits = (
        f"replace(regexp_extract(texts[{position}], '^-?[0-9]+(,[0-9]+)?$'), ',', '.')"
    )
    return f"try_cast({digits} AS DECIMAL(12, {scale}))"


CLASSIFICATION = """
  CASE WHEN contains(feed, 'Strom') THEN 'Strom' ELSE 'Gas' END AS commodity,
  list_filter(['Gewerbe', 'Privat', 'Heiz'], lambda name: contains(feed, name))[1] AS target_group,
  target_group = 'Gewerbe' AS prices_net
"""

LINES_CTE = rf"""
WITH records AS (
  SELECT *, list_transform(
    regexp_extract_all(';' || line_text, ';((?:"(?:[^"]|"")*"?)?[^;]*)', 1),
    lambda token: CASE WHEN starts_with(token, '"')
      THEN replace(regexp_extract(token, {_QUOTED_FIELD_PATTERN}, 1), '""', '"')
        || regexp_extract(token, {_QUOTED_FIELD_PATTERN}, 2)
      ELSE token END) AS fields
  FROM feed_lines WHERE line_text <> ''),
headers AS (
  SELECT *, list_transform({_HEADERS}, lambda name: replace(replace(name, '{{basis}}', price_basis),
    '{{rate}}', if(contains(src_file, 'Strom_'), 'Arbeitspreis HT', 'Arbeitspreis'))) AS needed
  FROM (SELECT src_file, feed, snapshot_date, fields AS header,
          if(list_contains(fields, '{GROSS_MARKER}'), 'brutto', 'netto') AS price_basis
        FROM records WHERE line_no = 1)),
mapped AS (
  SELECT *, list_transform(needed, lambda name: nullif(fields[list_position(header, name)], ''))
      AS texts,
    list_position(list_transform(needed, lambda name: list_contains(header, name)), false)
      AS first_missing
  FROM records LEFT JOIN headers USING (src_file, feed, snapshot_date) WHERE line_no <> 1),
typed AS (
  SELECT *, {_parse_integer_sql(1)} AS consumption, texts[2] AS zip, texts[3] AS city,
    {_parse_integer_sql(4)} AS households, {_parse_integer_sql(5)} AS offer_rank, texts[6] AS provider,
    texts[7] AS tariff_name, {_parse_decimal_sql(8)} AS price_sum_net, {_parse_decimal_sql(9)} AS basic_rate,
    {_parse_decimal_sql(10)} AS kwh_sum, {_parse_decimal_sql(11)} AS nc_bonus, {_parse_decimal_sql(12)} AS i_bonus,
    {_parse_decimal_sql(13, 4)} AS cents, (cents * 0.01)::DECIMAL(12, 6) AS kwh_rate,
    strftime(try_strptime(regexp_extract(texts[14], '^[0-9]{{1,2}}\.[0-9]{{1,2}}\.[0-9]{{4}}$'),
      '%d.%m.%Y'), '%Y%m%d') AS export_date
  FROM mapped),
checked AS (
  SELECT *, CASE WHEN consumption IS NULL THEN 1 WHEN households IS NULL THEN 4
      WHEN offer_rank IS NULL THEN 5
      WHEN price_sum_net IS NULL AND texts[8] IS NOT NULL THEN 8
      WHEN basic_rate IS NULL AND texts[9] IS NOT NULL THEN 9
      WHEN kwh_sum IS NULL AND texts[10] IS NOT NULL THEN 10
      WHEN nc_bonus IS NULL AND texts[11] IS NOT NULL THEN 11
      WHEN i_bonus IS NULL AND texts[12] IS NOT NULL THEN 12
      WHEN cents IS NULL AND texts[13] IS NOT NULL THEN 13 END AS first_bad,
    CASE WHEN header IS NULL THEN 'no_header' WHEN first_missing IS NOT NULL THEN 'missing_column'
      WHEN first_bad IS NOT NULL THEN 'bad_number' END AS reason
  FROM typed)
"""

CSV_FEED_INGEST = f"""{LINES_CTE}
SELECT snapshot_date, feed, export_date, {CLASSIFICATION}, consumption, zip, city, households,
  offer_rank, provider, tariff_name, price_sum_net, basic_rate, kwh_sum, nc_bonus, i_bonus,
  kwh_rate, src_file, line_no
FROM checked WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY feed, snapshot_date, consumption, zip, city, offer_rank
  ORDER BY src_file, line_no) = 1
"""

FEED_LINE_QUARANTINE = f"""{LINES_CTE}
SELECT src_file, feed, snapshot_date, line_no, reason,
  CASE WHEN reason <> 'no_header' THEN {_COLUMNS}[coalesce(first_missing, first_bad)] END
    AS bad_column,
  CASE WHEN reason = 'bad_number' THEN texts[first_bad] END AS bad_value, line_text
FROM checked WHERE reason IS NOT NULL
"""

FEED_HEADER_DRIFT = f"""{LINES_CTE},
counts AS (
  SELECT src_file, feed, snapshot_date, count(*) - 1 AS data_lines FROM records GROUP BY ALL),
compared AS (
  SELECT *, {CLASSIFICATION},
    [list_position(header, name) FOR name IN needed IF list_contains(header, name)] AS found
  FROM headers JOIN counts USING (src_file, feed, snapshot_date))
SELECT src_file, feed, snapshot_date, price_basis,
  [name FOR name IN needed IF NOT list_contains(header, name)] AS missing_names,
  [name FOR name IN header IF NOT list_contains(needed, name)] AS extra_names,
  found <> list_sort(found) AS reordered,
  (price_basis = 'netto') <> prices_net AS basis_mismatch, data_lines
FROM compared
"""
