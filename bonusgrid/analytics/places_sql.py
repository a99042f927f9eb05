"""DuckDB reference queries used to test the place reports."""

from bonusgrid.plans.calculation.job_sql import AVAILABLE, OPEN_AREAS


def _distinct_places_sql(table: str) -> str:
    return f"SELECT DISTINCT zip, city FROM {table} WHERE zip IS NOT NULL AND city IS NOT NULL"


def _normalise_city_sql(city: str) -> str:
    transliterated = f"replace(replace(replace(lower(trim({city}, ' ')), 'ä', 'ae'), 'ö', 'oe'), 'ü', 'ue')"
    return f"replace({transliterated}, 'ß', 'ss')"


def _edit_distance_sql(left: str, right: str) -> str:
    """Build a SQL expression for character-level Levenshtein distance.

    DuckDB counts edits in bytes, so each character is first mapped to a single-byte code.
    """
    alphabet = f"list_sort(list_distinct(string_split('^' || {left} || {right}, '')))"
    encoded_char = f"chr(list_position({alphabet}, c))"
    encoded_operands = (
        f"array_to_string([{encoded_char} FOR c IN string_split('^' || {operand}, '')], '')"
        for operand in (left, right)
    )
    return f"levenshtein({', '.join(encoded_operands)})"


AREA_COVERAGE_GAPS = f"""
WITH listed AS (
  SELECT commodity, zip, city, max(households) AS households, max(snapshot_date) AS last_listed
  FROM market_snapshots GROUP BY ALL),
sold AS (
  SELECT commodity, zip, city, count(DISTINCT area_collection) AS collections
  FROM {OPEN_AREAS} GROUP BY ALL)
SELECT coalesce(l.commodity, s.commodity) AS commodity, coalesce(l.zip, s.zip) AS zip,
  coalesce(l.city, s.city) AS city, if(s.commodity IS NULL, 'no_area', 'no_market') AS gap,
  households, last_listed, coalesce(collections, 0) AS collections
FROM listed l FULL JOIN sold s ON l.commodity = s.commodity
  AND l.zip IS NOT DISTINCT FROM s.zip AND l.city IS NOT DISTINCT FROM s.city
WHERE l.commodity IS NULL OR s.commodity IS NULL
"""

PLACE_NAME_MATCHES = f"""
SELECT * FROM ({_distinct_places_sql("area_assignment")} EXCEPT {_distinct_places_sql("market_snapshots")}) a
LEFT JOIN LATERAL (
  SELECT m.zip AS market_zip, m.city AS market_city,
    {_edit_distance_sql(_normalise_city_sql("a.city"), _normalise_city_sql("m.city"))} AS distance
  FROM ({_distinct_places_sql("market_snapshots")}) m
  WHERE ltrim(trim(m.zip, ' '), '0') = ltrim(trim(a.zip, ' '), '0') AND distance <= 2
  ORDER BY distance, m.city, m.zip LIMIT 1) ON true
"""

TARIFF_OVERLAPS = f"""
WITH offered AS (
  SELECT * FROM {OPEN_AREAS} JOIN tariffs_available USING (area_collection, commodity)
  WHERE {AVAILABLE} AND consumption_from IS NOT NULL AND consumption_until IS NOT NULL)
SELECT DISTINCT a.zip, a.city, a.tariff_name, a.commodity, a.pid AS pid_a, b.pid AS pid_b,
  greatest(a.consumption_from, b.consumption_from) AS overlap_from,
  least(a.consumption_until, b.consumption_until) AS overlap_until
FROM offered a JOIN offered b ON a.zip IS NOT DISTINCT FROM b.zip
  AND a.city IS NOT DISTINCT FROM b.city AND a.tariff_name = b.tariff_name
  AND a.commodity = b.commodity AND a.pid < b.pid
WHERE overlap_from <= overlap_until
"""

PRICING_ZONES = f"""
WITH RECURSIVE places AS ({_distinct_places_sql("area_assignment")}),
neighbours AS (SELECT DISTINCT a.zip, b.zip AS other FROM places a JOIN places b USING (city)),
reached (zip, other) AS (
  SELECT * FROM neighbours
  UNION
  SELECT r.zip, n.other FROM reached r JOIN neighbours n ON n.zip = r.other)
SELECT zip, city, zone_zip, count(*) OVER zone AS zone_places,
  count(DISTINCT zip) OVER zone AS zone_zips, count(DISTINCT city) OVER zone AS zone_cities
FROM places JOIN (SELECT zip, min(other) AS zone_zip FROM reached GROUP BY zip) USING (zip)
WINDOW zone AS (PARTITION BY zone_zip)
"""
