"""All-pairs DuckDB reference queries for testing the provider repricing groups."""

OVERNIGHT_MOVES = """(
  WITH rates AS (
    SELECT feed, zip, city, provider, snapshot_date, min(kwh_rate) AS rate FROM market_snapshots
    WHERE provider IS NOT NULL AND kwh_rate IS NOT NULL GROUP BY ALL)
  SELECT n.* EXCLUDE (rate), n.rate - o.rate AS move
  FROM rates n JOIN rates o ON n.feed = o.feed AND n.provider = o.provider
    AND n.zip IS NOT DISTINCT FROM o.zip AND n.city IS NOT DISTINCT FROM o.city
    AND n.snapshot_date = o.snapshot_date + 1)
"""

PROVIDER_REPRICING_GROUPS = f"""
WITH RECURSIVE moved AS (SELECT * FROM {OVERNIGHT_MOVES} WHERE move <> 0),
linked AS (
  SELECT a.provider, b.provider AS partner
  FROM moved a JOIN moved b ON a.feed = b.feed AND a.snapshot_date = b.snapshot_date
    AND a.zip IS NOT DISTINCT FROM b.zip AND a.city IS NOT DISTINCT FROM b.city
    AND a.provider <> b.provider
  GROUP BY ALL HAVING count(*) FILTER (a.move = b.move) >= greatest(5, count(*) / 2)),
reached (provider, member) AS (
  SELECT DISTINCT provider, provider FROM moved
  UNION
  SELECT r.provider, partner FROM reached r JOIN linked l ON l.provider = r.member)
SELECT provider, (SELECT count(*) FROM moved m WHERE m.provider = r.provider) AS moves,
  (SELECT count(*) FROM linked l WHERE l.provider = r.provider) AS links,
  min(member) AS group_name, count(*) AS group_size
FROM reached r GROUP BY provider
"""
