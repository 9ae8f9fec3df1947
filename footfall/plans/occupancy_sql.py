"""Reference SQL (DuckDB dialect) for the occupancy reports.

Each constant states, over the stored tables registered as views under
their own names, what the matching report returns. The tests run them in
DuckDB and compare with the Spark jobs.
"""

# Occupancy facts as a CTE chain ending in ``facts``.
FACTS_CTE = r"""
WITH obs AS (
  SELECT site_name, capacity_text, as_of FROM occupancy_store
  UNION ALL
  SELECT site_name, capacity_text, as_of FROM occupancy_lake
), obs_rows AS (
  SELECT DISTINCT site_name, capacity_text, as_of FROM obs
), typed AS (
  SELECT site_name, capacity_text, as_of,
    CASE WHEN regexp_full_match(capacity_text, '[0-9]{1,3}')
              AND TRY_CAST(capacity_text AS INTEGER) <= 100
         THEN TRY_CAST(capacity_text AS INTEGER) END AS pct,
    CASE WHEN regexp_full_match(as_of, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(as_of, '%Y-%m-%d %H:%M:%S') END AS ts
  FROM obs_rows WHERE site_name IS NOT NULL
), slotted AS (
  SELECT *,
    CAST(date_trunc('day', ts)
         + to_minutes(CAST(round_even(epoch(ts - date_trunc('day', ts)) / 1800.0, 0) AS BIGINT) * 30)
         AS TIMESTAMP) AS slot
  FROM typed WHERE ts IS NOT NULL
), ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY site_name, slot ORDER BY as_of DESC, pct DESC NULLS LAST) AS rn,
    count(*) OVER (PARTITION BY site_name, slot) AS n_obs
  FROM slotted
), facts AS (
  SELECT site_name, slot, pct AS occupancy_pct, as_of, n_obs FROM ranked WHERE rn = 1
), numeric_facts AS (
  SELECT * FROM facts WHERE occupancy_pct IS NOT NULL
)
"""

OCCUPANCY_FACTS_SQL = FACTS_CTE + "SELECT * FROM facts"

CAPTURES_IN_WINDOW_SQL = FACTS_CTE + """
SELECT * FROM facts WHERE hour(slot) * 60 + minute(slot) BETWEEN 420 AND 1350
"""

OCCUPANCY_BY_SITE_SQL = FACTS_CTE + """
SELECT site_name, avg(occupancy_pct) AS mean_pct, min(occupancy_pct) AS min_pct,
       max(occupancy_pct) AS max_pct, count(*) AS n_obs
FROM numeric_facts GROUP BY site_name
"""

OCCUPANCY_BY_TIME_SQL = FACTS_CTE + """
SELECT site_name, strftime(slot, '%H:%M') AS time_of_day, avg(occupancy_pct) AS mean_pct,
       count(*) AS n_obs
FROM numeric_facts GROUP BY 1, 2
"""

OCCUPANCY_BY_WEEKDAY_SQL = FACTS_CTE + """
SELECT site_name, CAST(isodow(slot) AS INTEGER) AS weekday, avg(occupancy_pct) AS mean_pct,
       count(*) AS n_obs
FROM numeric_facts GROUP BY 1, 2
"""

OCCUPANCY_HEATMAP_SQL = FACTS_CTE + """
SELECT site_name, CAST(isodow(slot) AS INTEGER) AS weekday, strftime(slot, '%H:%M') AS time_of_day,
       avg(occupancy_pct) AS mean_pct, count(*) AS n_obs
FROM numeric_facts GROUP BY 1, 2, 3
"""

OCCUPANCY_WEEKLY_SQL = FACTS_CTE + """
SELECT site_name, CAST(date_trunc('week', slot) AS DATE) AS week_start,
       avg(occupancy_pct) AS mean_pct, count(*) AS n_obs,
       count(DISTINCT CAST(slot AS DATE)) AS n_days
FROM numeric_facts GROUP BY 1, 2
"""

OCCUPANCY_TREND_SQL = FACTS_CTE + """
, daily AS (
  SELECT site_name, CAST(slot AS DATE) AS day, CAST(sum(occupancy_pct) AS DOUBLE) AS s,
         count(*) AS n_obs
  FROM numeric_facts GROUP BY 1, 2
)
SELECT site_name, day, s / n_obs AS daily_mean, n_obs,
  sum(s) OVER w / sum(n_obs) OVER w AS trailing_7d_mean
FROM daily
WINDOW w AS (PARTITION BY site_name ORDER BY day
             RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
"""

BUSIEST_SITES_SQL = FACTS_CTE + """
, by_site AS (
  SELECT site_name, avg(occupancy_pct) AS mean_pct, count(*) AS n_obs
  FROM numeric_facts GROUP BY site_name
), ranked_sites AS (
  SELECT CAST(row_number() OVER (ORDER BY mean_pct DESC, n_obs DESC, site_name) AS INTEGER) AS rank,
         site_name, mean_pct, n_obs
  FROM by_site
)
SELECT * FROM ranked_sites WHERE rank <= 10
"""

PEAK_QUIET_SLOTS_SQL = FACTS_CTE + """
, by_time AS (
  SELECT site_name, strftime(slot, '%H:%M') AS time_of_day, avg(occupancy_pct) AS mean_pct
  FROM numeric_facts GROUP BY 1, 2
), ranked_times AS (
  SELECT *,
    row_number() OVER (PARTITION BY site_name ORDER BY mean_pct DESC, time_of_day) AS peak_rank,
    row_number() OVER (PARTITION BY site_name ORDER BY mean_pct ASC, time_of_day) AS quiet_rank
  FROM by_time
)
SELECT site_name, 'peak' AS kind, CAST(peak_rank AS INTEGER) AS rank, time_of_day, mean_pct
FROM ranked_times WHERE peak_rank <= 3
UNION ALL
SELECT site_name, 'quiet' AS kind, CAST(quiet_rank AS INTEGER) AS rank, time_of_day, mean_pct
FROM ranked_times WHERE quiet_rank <= 3
"""

SITE_DAY_COVERAGE_SQL = FACTS_CTE + """
SELECT site_name, CAST(slot AS DATE) AS day, count(*) AS n_slots,
       count(occupancy_pct) AS n_numeric, count(*) / 32.0 AS coverage
FROM facts WHERE hour(slot) * 60 + minute(slot) BETWEEN 420 AND 1350
GROUP BY 1, 2
"""

OCCUPANCY_JUMPS_SQL = FACTS_CTE + """
SELECT c.site_name, c.slot, p.occupancy_pct AS prev_pct, c.occupancy_pct,
       c.occupancy_pct - p.occupancy_pct AS change
FROM numeric_facts c
JOIN numeric_facts p ON p.site_name = c.site_name AND p.slot = c.slot - INTERVAL 30 MINUTE
"""

STALE_SITES_SQL = FACTS_CTE + """
, last_seen AS (
  SELECT site_name, max(slot) AS last_slot FROM numeric_facts GROUP BY site_name
), newest AS (SELECT max(last_slot) AS t FROM last_seen)
SELECT site_name, last_slot, epoch(t - last_slot) / 3600.0 AS hours_behind
FROM last_seen, newest WHERE last_slot < t - INTERVAL 24 HOUR
"""

CROWDED_STREAKS_SQL = FACTS_CTE + """
, crowded AS (
  SELECT site_name, slot, occupancy_pct,
    CAST(epoch(slot) / 1800 AS BIGINT)
      - row_number() OVER (PARTITION BY site_name ORDER BY slot) AS grp
  FROM facts WHERE occupancy_pct >= 90
)
SELECT site_name, min(slot) AS start_slot, max(slot) AS end_slot,
       CAST(count(*) AS INTEGER) AS n_slots, max(occupancy_pct) AS peak_pct
FROM crowded GROUP BY site_name, grp
"""

MISSING_SLOTS_SQL = FACTS_CTE + """
, span AS (SELECT min(CAST(slot AS DATE)) AS lo, max(CAST(slot AS DATE)) AS hi FROM facts),
days AS (
  SELECT CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY)) AS TIMESTAMP) AS day
  FROM span
), grid AS (
  SELECT DISTINCT v.site_name, d.day + to_minutes(420 + 30 * k.k) AS slot
  FROM venues v, days d, range(32) AS k(k)
)
SELECT g.site_name, g.slot FROM grid g
WHERE NOT EXISTS (SELECT 1 FROM facts f WHERE f.site_name = g.site_name AND f.slot = g.slot)
"""

COLLECTION_OUTAGES_SQL = FACTS_CTE + """
, span AS (SELECT min(CAST(slot AS DATE)) AS lo, max(CAST(slot AS DATE)) AS hi FROM facts),
days AS (
  SELECT CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY)) AS TIMESTAMP) AS day
  FROM span
), grid AS (
  SELECT d.day, d.day + to_minutes(420 + 30 * k.k) AS slot FROM days d, range(32) AS k(k)
), empty AS (
  SELECT g.day, g.slot FROM grid g
  WHERE NOT EXISTS (SELECT 1 FROM facts f WHERE f.slot = g.slot)
), grouped AS (
  SELECT day, slot,
    CAST(epoch(slot) / 1800 AS BIGINT) - row_number() OVER (PARTITION BY day ORDER BY slot) AS grp
  FROM empty
)
SELECT min(slot) AS start_slot, max(slot) AS end_slot, CAST(count(*) AS INTEGER) AS n_slots
FROM grouped GROUP BY day, grp
"""

OCCUPANCY_FORWARD_FILL_SQL = FACTS_CTE + """
, site_days AS (SELECT DISTINCT site_name, CAST(slot AS DATE) AS day FROM facts),
grid AS (
  SELECT site_name, day, CAST(day AS TIMESTAMP) + to_minutes(420 + 30 * k.k) AS slot
  FROM site_days, range(32) AS k(k)
)
SELECT g.site_name, g.slot,
  (SELECT f.occupancy_pct FROM numeric_facts f
   WHERE f.site_name = g.site_name AND CAST(f.slot AS DATE) = g.day AND f.slot <= g.slot
   ORDER BY f.slot DESC LIMIT 1) AS filled_pct,
  (SELECT max(f.slot) FROM numeric_facts f
   WHERE f.site_name = g.site_name AND CAST(f.slot AS DATE) = g.day AND f.slot <= g.slot) AS source_slot
FROM grid g
"""

SITE_MAP_SQL = FACTS_CTE + """
, latest AS (
  SELECT site_name, slot AS latest_slot, occupancy_pct,
    row_number() OVER (PARTITION BY site_name ORDER BY slot DESC) AS rn
  FROM numeric_facts
)
SELECT v.site_name, v.latitude, v.longitude, l.latest_slot, l.occupancy_pct
FROM venues v LEFT JOIN latest l ON l.site_name = v.site_name AND l.rn = 1
"""

CONFLICTING_CAPTURES_SQL = FACTS_CTE + """
SELECT site_name, slot, count(DISTINCT coalesce(pct, -1)) AS n_values,
       min(pct) AS min_pct, max(pct) AS max_pct, count(*) AS n_rows
FROM slotted GROUP BY site_name, slot HAVING count(DISTINCT coalesce(pct, -1)) >= 2
"""

CLOSURE_COUNTS_SQL = r"""
WITH obs_rows AS (
  SELECT DISTINCT site_name, capacity_text, as_of FROM (
    SELECT site_name, capacity_text, as_of FROM occupancy_store
    UNION ALL SELECT site_name, capacity_text, as_of FROM occupancy_lake)
  WHERE site_name IS NOT NULL AND capacity_text IS NOT NULL
)
SELECT site_name, CAST(try_strptime(substr(as_of, 1, 10), '%Y-%m-%d') AS DATE) AS day,
  count(*) FILTER (WHERE regexp_matches(lower(capacity_text), '\bclosed\b')) AS n_closed,
  count(*) AS n_rows
FROM obs_rows GROUP BY 1, 2
HAVING count(*) FILTER (WHERE regexp_matches(lower(capacity_text), '\bclosed\b')) > 0
"""

BADGE_LABEL_PROFILE_SQL = r"""
WITH obs AS (
  SELECT site_name, capacity_text FROM occupancy_store
  UNION ALL SELECT site_name, capacity_text FROM occupancy_lake
)
SELECT capacity_text, count(*) AS n_rows, count(DISTINCT site_name) AS n_sites
FROM obs
WHERE NOT coalesce(regexp_full_match(capacity_text, '[0-9]{1,3}')
                   AND TRY_CAST(capacity_text AS INTEGER) <= 100, FALSE)
GROUP BY capacity_text
"""

UNLISTED_CARD_SITES_SQL = """
WITH obs AS (
  SELECT site_name, as_of FROM occupancy_store
  UNION ALL SELECT site_name, as_of FROM occupancy_lake
)
SELECT site_name, count(*) AS n_rows, min(as_of) AS first_seen, max(as_of) AS last_seen
FROM obs
WHERE site_name IS NOT NULL AND site_name NOT IN (SELECT site_name FROM venues)
GROUP BY site_name
"""

VENUES_NEVER_CAPTURED_SQL = """
SELECT DISTINCT site_name FROM venues
WHERE site_name NOT IN (
  SELECT site_name FROM occupancy_store WHERE site_name IS NOT NULL
  UNION SELECT site_name FROM occupancy_lake WHERE site_name IS NOT NULL)
"""

OCCUPANCY_ANOMALIES_SQL = FACTS_CTE + """
, grouped AS (
  SELECT site_name, slot, occupancy_pct,
    avg(occupancy_pct) OVER g AS group_mean,
    stddev_pop(occupancy_pct) OVER g AS group_sd,
    count(*) OVER g AS n
  FROM numeric_facts
  WINDOW g AS (PARTITION BY site_name,
                            CASE WHEN isodow(slot) <= 5 THEN 'weekday' ELSE 'weekend' END,
                            strftime(slot, '%H:%M'))
)
SELECT site_name, slot, occupancy_pct, group_mean, group_sd,
       (occupancy_pct - group_mean) / group_sd AS z
FROM grouped WHERE n >= 5 AND group_sd > 0 AND abs(occupancy_pct - group_mean) > 3 * group_sd
"""

SIMILAR_SITES_SQL = FACTS_CTE + """
, times AS (
  SELECT site_name, strftime(slot, '%H:%M') AS time_of_day, avg(occupancy_pct) AS mean_pct
  FROM numeric_facts GROUP BY 1, 2
), pairs AS (
  SELECT a.site_name, b.site_name AS other_site, corr(a.mean_pct, b.mean_pct) AS similarity,
         count(*) AS n_times, var_pop(a.mean_pct) AS var_a, var_pop(b.mean_pct) AS var_b
  FROM times a JOIN times b ON a.time_of_day = b.time_of_day AND a.site_name <> b.site_name
  GROUP BY 1, 2
), top AS (
  SELECT *, row_number() OVER (PARTITION BY site_name ORDER BY similarity DESC, other_site) AS rank
  FROM pairs WHERE n_times >= 8 AND var_a > 1e-9 AND var_b > 1e-9
)
SELECT site_name, CAST(rank AS INTEGER) AS rank, other_site, similarity, n_times
FROM top WHERE rank <= 3
"""

SITE_CAPACITY_PRESSURE_SQL = FACTS_CTE + """
SELECT site_name, CAST(date_trunc('week', slot) AS DATE) AS week_start,
       count(*) AS n_obs, count(*) FILTER (WHERE occupancy_pct >= 80) AS n_pressed,
       count(*) FILTER (WHERE occupancy_pct >= 80) / count(*) AS pressed_share
FROM numeric_facts
WHERE hour(slot) * 60 + minute(slot) BETWEEN 420 AND 1350
GROUP BY 1, 2
"""
