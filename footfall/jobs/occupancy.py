"""Occupancy reports over a data folder, one function per report.

Each function takes a session and the folder holding the input tables and
returns the report as a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.plans import occupancy as occ
from footfall.plans import forecast as fc
from footfall.plans import profiles as prof
from footfall.plans import weather as wx
from footfall.sources.tables import Tables


def _facts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return occ.facts(t.occupancy_store, t.occupancy_lake)


def _rows(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return occ.observations(t.occupancy_store, t.occupancy_lake)


def occupancy_facts(spark: SparkSession, root: str) -> DataFrame:
    """One typed observation per site and half-hour slot from the table and the lake."""
    return _facts(spark, root)


def captures_in_window(spark: SparkSession, root: str) -> DataFrame:
    """Facts within the collection hours 07:00-22:30."""
    return occ.captures_in_window(_facts(spark, root))


def occupancy_by_site(spark: SparkSession, root: str) -> DataFrame:
    """Mean, minimum and maximum occupancy per site."""
    return occ.by_site(_facts(spark, root))


def occupancy_by_time(spark: SparkSession, root: str) -> DataFrame:
    """Mean occupancy per site and time of day."""
    return occ.by_time(_facts(spark, root))


def occupancy_by_weekday(spark: SparkSession, root: str) -> DataFrame:
    """Mean occupancy per site and ISO weekday."""
    return occ.by_weekday(_facts(spark, root))


def occupancy_heatmap(spark: SparkSession, root: str) -> DataFrame:
    """Mean occupancy per site, weekday and time of day."""
    return occ.heatmap(_facts(spark, root))


def occupancy_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Mean occupancy per site and ISO week."""
    return occ.weekly(_facts(spark, root))


def occupancy_trend(spark: SparkSession, root: str) -> DataFrame:
    """Daily mean per site with a trailing seven-day mean."""
    return occ.trend(_facts(spark, root))


def busiest_sites(spark: SparkSession, root: str) -> DataFrame:
    """The ten sites with the highest mean occupancy."""
    return occ.busiest(occ.by_site(_facts(spark, root)))


def peak_quiet_slots(spark: SparkSession, root: str) -> DataFrame:
    """Three busiest and three quietest times of day per site."""
    return occ.peak_quiet(occ.by_time(_facts(spark, root)))


def site_day_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Share of the 32 expected captures each site has per day."""
    return occ.day_coverage(_facts(spark, root))


def occupancy_jumps(spark: SparkSession, root: str) -> DataFrame:
    """Changes between a site's adjacent half-hour facts."""
    return occ.jumps(_facts(spark, root))


def stale_sites(spark: SparkSession, root: str) -> DataFrame:
    """Sites whose latest numeric fact lags the newest by more than a day."""
    return occ.stale_sites(_facts(spark, root))


def occupancy_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Facts far from the site's usual value for that day type and time."""
    return occ.anomalies(_facts(spark, root))


def occupancy_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile per site and time of day."""
    return occ.percentiles(_facts(spark, root))


def crowded_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Runs of consecutive slots at or above 90 percent."""
    return occ.crowded_streaks(_facts(spark, root))


def quiet_windows(spark: SparkSession, root: str) -> DataFrame:
    """Longest usually-quiet stretch per site and weekday."""
    return occ.quiet_windows(occ.heatmap(_facts(spark, root)))


def missing_slots(spark: SparkSession, root: str) -> DataFrame:
    """Expected captures with no observation, per listed site."""
    t = Tables(spark, root)
    return occ.missing_slots(occ.facts(t.occupancy_store, t.occupancy_lake), t.venues)


def collection_outages(spark: SparkSession, root: str) -> DataFrame:
    """Stretches of expected slots in which no site was captured."""
    return occ.collection_outages(_facts(spark, root))


def occupancy_forward_fill(spark: SparkSession, root: str) -> DataFrame:
    """Full half-hour grid per site and day with gaps filled from earlier that day."""
    return occ.forward_fill(_facts(spark, root))


def audit_sample(spark: SparkSession, root: str, seed: int = 0) -> DataFrame:
    """Up to 20 random facts per site for checking by hand (repeatable for a seed)."""
    return occ.audit_sample(_facts(spark, root), seed=seed)


def site_map(spark: SparkSession, root: str) -> DataFrame:
    """Latest numeric occupancy of every listed site with its coordinates."""
    t = Tables(spark, root)
    return occ.site_map(occ.facts(t.occupancy_store, t.occupancy_lake), t.venues)


def conflicting_captures(spark: SparkSession, root: str) -> DataFrame:
    """Site and slot pairs whose stored rows disagree."""
    return occ.conflicting_captures(_rows(spark, root))


def closure_counts(spark: SparkSession, root: str) -> DataFrame:
    """How often each site showed as closed, per day."""
    return occ.closure_counts(_rows(spark, root))


def badge_label_profile(spark: SparkSession, root: str) -> DataFrame:
    """Counts of capacity texts that are not clean percentages."""
    return occ.badge_label_profile(_rows(spark, root))


def unlisted_card_sites(spark: SparkSession, root: str) -> DataFrame:
    """Observed site names missing from the site list."""
    t = Tables(spark, root)
    return occ.unlisted_sites(occ.observations(t.occupancy_store, t.occupancy_lake), t.venues)


def venues_never_captured(spark: SparkSession, root: str) -> DataFrame:
    """Listed sites that no occupancy row mentions."""
    t = Tables(spark, root)
    return occ.never_captured(t.venues, occ.observations(t.occupancy_store, t.occupancy_lake))


def approx_distinct_sites_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct sites captured per day (about 1% error)."""
    return occ.approx_sites_per_day(_rows(spark, root))


def occupancy_weather(spark: SparkSession, root: str) -> DataFrame:
    """Every fact labelled wet, dry or unknown from the site's rainfall."""
    t = Tables(spark, root)
    return wx.occupancy_weather(occ.facts(t.occupancy_store, t.occupancy_lake), t.rainfall_lake)


def rain_effect(spark: SparkSession, root: str) -> DataFrame:
    """Wet versus dry mean occupancy per site."""
    return wx.rain_effect(occupancy_weather(spark, root))


def occupancy_by_rain_and_time(spark: SparkSession, root: str) -> DataFrame:
    """Mean occupancy by time of day in wet and dry slots."""
    return wx.by_rain_and_time(occupancy_weather(spark, root))


def rain_lag_effect(spark: SparkSession, root: str) -> DataFrame:
    """Occupancy after a wet versus a dry half hour, per site."""
    t = Tables(spark, root)
    return wx.rain_lag_effect(occ.facts(t.occupancy_store, t.occupancy_lake), t.rainfall_lake)


def rain_effect_model(spark: SparkSession, root: str) -> DataFrame:
    """Per-site rain coefficient with one intercept per time of day."""
    return wx.rain_effect_model(occupancy_weather(spark, root))


def wet_slot_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of each site's slots with rain."""
    return wx.wet_slot_share(Tables(spark, root).rainfall_lake)


def rain_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Runs of consecutive wet slots per site."""
    return wx.rain_episodes(Tables(spark, root).rainfall_lake)


def rainfall_value_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Site and slot pairs with several rainfall values."""
    return wx.value_conflicts(Tables(spark, root).rainfall_lake)


def rainfall_preview(spark: SparkSession, root: str) -> DataFrame:
    """The first five rainfall rows in a fixed order."""
    return wx.preview(Tables(spark, root).rainfall_lake)


def similar_sites(spark: SparkSession, root: str) -> DataFrame:
    """For each site, the three sites whose time-of-day profile correlates best."""
    return prof.similar_sites(occ.by_time(_facts(spark, root)))


def site_profile_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Five k-means clusters of sites by their weekday time-of-day profile."""
    return prof.profile_clusters(prof.weekday_profiles(_facts(spark, root)))


def occupancy_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Occupancy of the last seven days predicted from earlier weeks and the rain."""
    return fc.forecast(occupancy_weather(spark, root))


def site_capacity_pressure(spark: SparkSession, root: str) -> DataFrame:
    """Weekly share of each site's collection-hour captures at 80 percent or more."""
    return occ.capacity_pressure(_facts(spark, root))


def rain_onset_response(spark: SparkSession, root: str) -> DataFrame:
    """Occupancy just before and just after rain starts, per site."""
    t = Tables(spark, root)
    return wx.rain_onset_response(occ.facts(t.occupancy_store, t.occupancy_lake), t.rainfall_lake)
