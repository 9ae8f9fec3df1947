"""Registry of the reference SQL statements, by report name."""

from __future__ import annotations

from footfall.plans import occupancy_sql as o
from footfall.plans import warehouse_sql as w
from footfall.plans import weather_sql as x


def reference_sql() -> dict[str, str]:
    """Report name to DuckDB SQL over the stored tables (registered as views)."""
    return {
        "occupancy_facts": o.OCCUPANCY_FACTS_SQL,
        "captures_in_window": o.CAPTURES_IN_WINDOW_SQL,
        "occupancy_by_site": o.OCCUPANCY_BY_SITE_SQL,
        "occupancy_by_time": o.OCCUPANCY_BY_TIME_SQL,
        "occupancy_by_weekday": o.OCCUPANCY_BY_WEEKDAY_SQL,
        "occupancy_heatmap": o.OCCUPANCY_HEATMAP_SQL,
        "occupancy_weekly": o.OCCUPANCY_WEEKLY_SQL,
        "occupancy_trend": o.OCCUPANCY_TREND_SQL,
        "busiest_sites": o.BUSIEST_SITES_SQL,
        "peak_quiet_slots": o.PEAK_QUIET_SLOTS_SQL,
        "site_day_coverage": o.SITE_DAY_COVERAGE_SQL,
        "occupancy_jumps": o.OCCUPANCY_JUMPS_SQL,
        "stale_sites": o.STALE_SITES_SQL,
        "crowded_streaks": o.CROWDED_STREAKS_SQL,
        "missing_slots": o.MISSING_SLOTS_SQL,
        "collection_outages": o.COLLECTION_OUTAGES_SQL,
        "occupancy_forward_fill": o.OCCUPANCY_FORWARD_FILL_SQL,
        "site_map": o.SITE_MAP_SQL,
        "conflicting_captures": o.CONFLICTING_CAPTURES_SQL,
        "closure_counts": o.CLOSURE_COUNTS_SQL,
        "badge_label_profile": o.BADGE_LABEL_PROFILE_SQL,
        "unlisted_card_sites": o.UNLISTED_CARD_SITES_SQL,
        "venues_never_captured": o.VENUES_NEVER_CAPTURED_SQL,
        "occupancy_anomalies": o.OCCUPANCY_ANOMALIES_SQL,
        "similar_sites": o.SIMILAR_SITES_SQL,
        "site_capacity_pressure": o.SITE_CAPACITY_PRESSURE_SQL,
        "rain_onset_response": x.RAIN_ONSET_RESPONSE_SQL,
        "occupancy_weather": x.OCCUPANCY_WEATHER_SQL,
        "rain_effect": x.RAIN_EFFECT_SQL,
        "occupancy_by_rain_and_time": x.OCCUPANCY_BY_RAIN_AND_TIME_SQL,
        "rain_lag_effect": x.RAIN_LAG_EFFECT_SQL,
        "wet_slot_share": x.WET_SLOT_SHARE_SQL,
        "rain_episodes": x.RAIN_EPISODES_SQL,
        "rainfall_value_conflicts": x.RAINFALL_VALUE_CONFLICTS_SQL,
        "rainfall_preview": x.RAINFALL_PREVIEW_SQL,
        "rain_request_schedule": x.RAIN_REQUEST_SCHEDULE_SQL,
        "refresh_rainfall_table": x.REFRESH_RAINFALL_TABLE_SQL,
        "stream_rainfall_merge": x.STREAM_RAINFALL_MERGE_SQL,
        "refresh_occupancy_table": w.REFRESH_OCCUPANCY_TABLE_SQL,
        "lake_delta": w.LAKE_DELTA_SQL,
        "lake_load_counts": w.LAKE_LOAD_COUNTS_SQL,
        "stream_occupancy_merge": w.STREAM_OCCUPANCY_MERGE_SQL,
    }
