"""Reference SQL (DuckDB dialect) for the warehouse loads and checks."""

REFRESH_OCCUPANCY_TABLE_SQL = """
SELECT DISTINCT site_name, capacity_text, as_of FROM (
  SELECT site_name, capacity_text, as_of FROM occupancy_store
  UNION ALL SELECT site_name, capacity_text, as_of FROM occupancy_lake)
"""

LAKE_DELTA_SQL = """
SELECT site_name, capacity_text, as_of FROM occupancy_lake
EXCEPT
SELECT site_name, capacity_text, as_of FROM occupancy_store
"""

LAKE_LOAD_COUNTS_SQL = """
SELECT
  (SELECT count(*) FROM occupancy_lake) AS n_incoming,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM occupancy_store)) AS n_existing,
  (SELECT count(*) FROM (""" + REFRESH_OCCUPANCY_TABLE_SQL + """)) AS n_written,
  (SELECT count(*) FROM (""" + REFRESH_OCCUPANCY_TABLE_SQL + """))
    - (SELECT count(*) FROM (SELECT DISTINCT * FROM occupancy_store)) AS n_new
"""

STREAM_OCCUPANCY_MERGE_SQL = """
SELECT site_name, capacity_text, as_of FROM occupancy_store
UNION ALL
(SELECT site_name, capacity_text, as_of FROM occupancy_lake
 EXCEPT
 SELECT site_name, capacity_text, as_of FROM occupancy_store)
"""
