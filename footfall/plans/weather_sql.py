"""Reference SQL (DuckDB dialect) for the weather and rainfall-lake reports."""

from footfall.plans.occupancy_sql import FACTS_CTE

# Greatest non-null rainfall per site and slot, as an extra CTE after the facts.
SLOT_RAIN_CTE = """
, slot_rain AS (
  SELECT site_name, slot, max(value) AS rain_mm FROM rainfall_lake
  WHERE slot IS NOT NULL AND value IS NOT NULL GROUP BY site_name, slot
), weather AS (
  SELECT f.site_name, f.slot, f.occupancy_pct, r.rain_mm,
    CASE WHEN r.rain_mm > 0 THEN 'wet' WHEN r.rain_mm = 0 THEN 'dry' ELSE 'unknown' END AS weather
  FROM facts f LEFT JOIN slot_rain r ON r.site_name = f.site_name AND r.slot = f.slot
)
"""

OCCUPANCY_WEATHER_SQL = FACTS_CTE + SLOT_RAIN_CTE + "SELECT * FROM weather"

RAIN_EFFECT_SQL = FACTS_CTE + SLOT_RAIN_CTE + """
SELECT site_name,
  avg(occupancy_pct) FILTER (WHERE weather = 'wet') AS wet_mean,
  count(*) FILTER (WHERE weather = 'wet') AS n_wet,
  avg(occupancy_pct) FILTER (WHERE weather = 'dry') AS dry_mean,
  count(*) FILTER (WHERE weather = 'dry') AS n_dry,
  avg(occupancy_pct) FILTER (WHERE weather = 'wet')
    - avg(occupancy_pct) FILTER (WHERE weather = 'dry') AS difference
FROM weather WHERE occupancy_pct IS NOT NULL GROUP BY site_name
"""

OCCUPANCY_BY_RAIN_AND_TIME_SQL = FACTS_CTE + SLOT_RAIN_CTE + """
SELECT strftime(slot, '%H:%M') AS time_of_day, weather, avg(occupancy_pct) AS mean_pct,
       count(*) AS n_obs, count(DISTINCT site_name) AS n_sites
FROM weather WHERE occupancy_pct IS NOT NULL AND weather IN ('wet', 'dry')
GROUP BY 1, 2
"""

RAIN_LAG_EFFECT_SQL = FACTS_CTE + SLOT_RAIN_CTE + """
, lagged AS (
  SELECT f.site_name, f.occupancy_pct,
    CASE WHEN r.rain_mm > 0 THEN 'wet' WHEN r.rain_mm = 0 THEN 'dry' ELSE 'unknown' END AS prev
  FROM numeric_facts f
  LEFT JOIN slot_rain r ON r.site_name = f.site_name AND r.slot = f.slot - INTERVAL 30 MINUTE
)
SELECT site_name,
  avg(occupancy_pct) FILTER (WHERE prev = 'wet') AS after_wet_mean,
  count(*) FILTER (WHERE prev = 'wet') AS n_after_wet,
  avg(occupancy_pct) FILTER (WHERE prev = 'dry') AS after_dry_mean,
  count(*) FILTER (WHERE prev = 'dry') AS n_after_dry
FROM lagged GROUP BY site_name
"""

RAIN_SLOT_CTE = """
WITH slot_rain AS (
  SELECT site_name, slot, max(value) AS rain_mm FROM rainfall_lake
  WHERE slot IS NOT NULL AND value IS NOT NULL GROUP BY site_name, slot
)
"""

WET_SLOT_SHARE_SQL = RAIN_SLOT_CTE + """
SELECT site_name, count(*) AS n_slots, count(*) FILTER (WHERE rain_mm > 0) AS n_wet,
       count(*) FILTER (WHERE rain_mm > 0) / count(*) AS wet_share, sum(rain_mm) AS total_mm
FROM slot_rain GROUP BY site_name
"""

RAIN_EPISODES_SQL = RAIN_SLOT_CTE + """
, wet AS (
  SELECT site_name, slot, rain_mm,
    CAST(epoch(slot) / 1800 AS BIGINT) - row_number() OVER (PARTITION BY site_name ORDER BY slot) AS grp
  FROM slot_rain WHERE rain_mm > 0
)
SELECT site_name, min(slot) AS start_slot, max(slot) AS end_slot,
       CAST(count(*) AS INTEGER) AS n_slots, sum(rain_mm) AS total_mm
FROM wet GROUP BY site_name, grp
"""

RAINFALL_VALUE_CONFLICTS_SQL = """
SELECT site_name, slot, count(DISTINCT value) AS n_values, min(value) AS min_value,
       max(value) AS max_value
FROM rainfall_lake WHERE slot IS NOT NULL AND value IS NOT NULL
GROUP BY site_name, slot HAVING count(DISTINCT value) >= 2
"""

RAINFALL_PREVIEW_SQL = """
SELECT CAST(row_number() OVER (ORDER BY run_date NULLS FIRST, site_name NULLS FIRST,
         slot NULLS FIRST, value NULLS FIRST, nearest_station NULLS FIRST,
         file_key NULLS FIRST) AS INTEGER) AS row_no,
       run_date, site_name, nearest_station, value, slot, file_key
FROM rainfall_lake
ORDER BY row_no LIMIT 5
"""

REFRESH_RAINFALL_TABLE_SQL = """
SELECT DISTINCT site_name, nearest_station, value, slot FROM rainfall_lake
"""

STREAM_RAINFALL_MERGE_SQL = REFRESH_RAINFALL_TABLE_SQL

RAIN_ONSET_RESPONSE_SQL = FACTS_CTE + SLOT_RAIN_CTE + """
, onsets AS (
  SELECT r.site_name, r.slot FROM slot_rain r JOIN slot_rain p
    ON p.site_name = r.site_name AND p.slot = r.slot - INTERVAL 30 MINUTES
  WHERE r.rain_mm > 0 AND p.rain_mm = 0
)
SELECT o.site_name, count(*) AS n_onsets,
       avg(b.occupancy_pct) AS mean_before, avg(a.occupancy_pct) AS mean_after,
       avg(a.occupancy_pct - b.occupancy_pct) AS mean_change
FROM onsets o
JOIN numeric_facts b ON b.site_name = o.site_name AND b.slot = o.slot - INTERVAL 30 MINUTES
JOIN numeric_facts a ON a.site_name = o.site_name AND a.slot = o.slot + INTERVAL 30 MINUTES
GROUP BY 1
"""

RAIN_REQUEST_SCHEDULE_SQL = """
WITH days AS (SELECT DISTINCT run_date FROM rain_responses),
expected AS (
  SELECT run_date, CAST(run_date AS TIMESTAMP) + to_minutes(m) AS requested_at
  FROM days, range(420, 1351, 30) AS r(m)
),
stored AS (
  SELECT run_date, requested_at, count(*) AS n_stored FROM rain_responses GROUP BY 1, 2
)
SELECT e.run_date, e.requested_at, strftime(e.requested_at, '%Y-%m-%dT%H:%M:%S') AS request_time,
       coalesce(s.n_stored, 0) AS n_stored,
       'rainfall/rainfall_' || strftime(e.run_date, '%Y-%m-%d') || '.parquet' AS output_key
FROM expected e LEFT JOIN stored s USING (run_date, requested_at)
"""
