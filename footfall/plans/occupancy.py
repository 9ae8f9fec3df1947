"""Occupancy facts and the reports built on them.

Raw occupancy rows are text: ``(site_name, capacity_text, as_of)``. The
warehouse table and the lake both hold such rows, with repeats, conflicting
values and late files. :func:`facts` types them and keeps one observation per
site and half-hour slot; every report below starts from those facts.

Scale notes. The distinct and the per-slot choice are hash aggregations with
map-side partial aggregation, so repeated rows collapse before the shuffle.
After :func:`facts` a site holds at most one row per slot (48 a day), so
windows partitioned by site stay bounded by the calendar, not by how many raw
rows a busy site produces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions import text as tx
from footfall.functions import time as tm
from footfall.operators.runs import longest_run, runs

OBS_COLS = ["site_name", "capacity_text", "as_of"]
FACT_COLS = ["site_name", "slot", "occupancy_pct", "as_of", "n_obs"]
SLOTS_PER_DAY = 32


def observations(store: DataFrame, lake: DataFrame) -> DataFrame:
    """All occupancy rows of the warehouse table and the lake, repeats kept."""
    return store.select(*OBS_COLS).unionByName(lake.select(*OBS_COLS))


def typed(rows: DataFrame) -> DataFrame:
    """Add ``occupancy_pct``, the parsed wall time ``as_of_ts`` and its rounded ``slot``."""
    as_of_ts = tm.parse_wall_time("as_of")
    return rows.select(
        *rows.columns,
        tx.capacity_pct("capacity_text").alias("occupancy_pct"),
        as_of_ts.alias("as_of_ts"),
        tm.round_to_slot(as_of_ts).alias("slot"),
    )


def _winner_key(as_of_ts: Column, pct: Column) -> Column:
    """One long ordering rows by capture time, then pct (null lowest)."""
    return tm.epoch_seconds(as_of_ts) * 128 + (F.coalesce(pct, F.lit(-1)) + 1)


def facts_from_rows(rows: DataFrame) -> DataFrame:
    """One typed observation per (site_name, slot) from raw occupancy rows.

    Rows are made distinct; rows with a null site or an ``as_of`` not of the
    form ``yyyy-MM-dd HH:mm:ss`` are dropped. The winner of a slot is the row
    with the latest ``as_of``, then the highest pct (null lowest); ``n_obs``
    counts the distinct rows of the slot. The winner is found with a single
    ``max`` over a packed long, which keeps the aggregation hash-based.
    """
    valid = typed(rows.select(*OBS_COLS).distinct()).filter(
        F.col("site_name").isNotNull() & F.col("as_of_ts").isNotNull()
    )
    agg = valid.groupBy("site_name", "slot").agg(
        F.max(_winner_key(F.col("as_of_ts"), F.col("occupancy_pct"))).alias("_key"),
        F.count(F.lit(1)).alias("n_obs"),
    )
    pct = (F.pmod("_key", F.lit(128)) - 1).cast("int")
    as_of = tm.format_wall_time(tm.from_epoch_seconds(F.floor(F.col("_key") / 128)))
    return agg.select(
        "site_name",
        "slot",
        F.when(pct >= 0, pct).alias("occupancy_pct"),
        as_of.alias("as_of"),
        "n_obs",
    )


def facts(store: DataFrame, lake: DataFrame) -> DataFrame:
    """Occupancy facts of the warehouse table and the lake together."""
    return facts_from_rows(observations(store, lake))


def numeric(f: DataFrame) -> DataFrame:
    """Facts with a known percentage."""
    return f.filter(F.col("occupancy_pct").isNotNull())


def captures_in_window(f: DataFrame) -> DataFrame:
    """Facts whose slot lies in the collection hours 07:00-22:30, bounds included."""
    return f.filter(tm.in_collection_window("slot"))


def _mean_stats(group_cols: list[str]):
    return [
        F.avg(F.col("occupancy_pct").cast("double")).alias("mean_pct"),
        F.count(F.lit(1)).alias("n_obs"),
    ]


def by_site(f: DataFrame) -> DataFrame:
    """Mean, minimum and maximum pct per site, with the number of facts used."""
    return numeric(f).groupBy("site_name").agg(
        F.avg(F.col("occupancy_pct").cast("double")).alias("mean_pct"),
        F.min("occupancy_pct").alias("min_pct"),
        F.max("occupancy_pct").alias("max_pct"),
        F.count(F.lit(1)).alias("n_obs"),
    )


def by_time(f: DataFrame) -> DataFrame:
    """Mean pct per site and ``HH:mm`` time of day."""
    return (
        numeric(f)
        .withColumn("time_of_day", tm.time_of_day("slot"))
        .groupBy("site_name", "time_of_day")
        .agg(*_mean_stats([]))
    )


def by_weekday(f: DataFrame) -> DataFrame:
    """Mean pct per site and ISO weekday (Monday 1)."""
    return (
        numeric(f)
        .withColumn("weekday", tm.iso_weekday("slot"))
        .groupBy("site_name", "weekday")
        .agg(*_mean_stats([]))
    )


def heatmap(f: DataFrame) -> DataFrame:
    """Mean pct per site, ISO weekday and time of day."""
    return (
        numeric(f)
        .withColumn("weekday", tm.iso_weekday("slot"))
        .withColumn("time_of_day", tm.time_of_day("slot"))
        .groupBy("site_name", "weekday", "time_of_day")
        .agg(*_mean_stats([]))
    )


def weekly(f: DataFrame) -> DataFrame:
    """Mean pct per site and ISO week, with facts and distinct days used."""
    return (
        numeric(f)
        .withColumn("week_start", tm.iso_week_start("slot"))
        .withColumn("day", F.to_date("slot"))
        .groupBy("site_name", "week_start")
        .agg(
            F.avg(F.col("occupancy_pct").cast("double")).alias("mean_pct"),
            F.count(F.lit(1)).alias("n_obs"),
            F.countDistinct("day").alias("n_days"),
        )
    )


def trend(f: DataFrame) -> DataFrame:
    """Daily mean per site with the trailing seven-calendar-day mean (observations weighted equally)."""
    daily = (
        numeric(f)
        .withColumn("day", F.to_date("slot"))
        .groupBy("site_name", "day")
        .agg(
            F.sum("occupancy_pct").cast("double").alias("_sum"),
            F.count(F.lit(1)).alias("n_obs"),
        )
    )
    w = Window.partitionBy("site_name").orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    return daily.select(
        "site_name",
        "day",
        (F.col("_sum") / F.col("n_obs")).alias("daily_mean"),
        "n_obs",
        (F.sum("_sum").over(w) / F.sum("n_obs").over(w)).alias("trailing_7d_mean"),
    )


def busiest(site_stats: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` sites with the highest mean (ties: more facts, then name)."""
    order = [F.desc("mean_pct"), F.desc("n_obs"), F.asc("site_name")]
    top = site_stats.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "site_name", "mean_pct", "n_obs",
    )


def peak_quiet(times: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` busiest and ``k`` quietest times of day per site (ties: earlier time)."""
    peak = Window.partitionBy("site_name").orderBy(F.desc("mean_pct"), F.asc("time_of_day"))
    quiet = Window.partitionBy("site_name").orderBy(F.asc("mean_pct"), F.asc("time_of_day"))
    ranked = times.select(
        "site_name", "time_of_day", "mean_pct",
        F.row_number().over(peak).alias("peak_rank"),
        F.row_number().over(quiet).alias("quiet_rank"),
    )
    kinds = F.array(
        F.struct(F.lit("peak").alias("kind"), F.col("peak_rank").alias("rank")),
        F.struct(F.lit("quiet").alias("kind"), F.col("quiet_rank").alias("rank")),
    )
    return (
        ranked.select("site_name", "time_of_day", "mean_pct", F.inline(kinds))
        .filter(F.col("rank") <= k)
        .select("site_name", "kind", F.col("rank").cast("int").alias("rank"), "time_of_day",
                "mean_pct")
    )


def day_coverage(f: DataFrame) -> DataFrame:
    """Per site and day: distinct slots in the collection hours, numeric ones, share of 32."""
    return (
        captures_in_window(f)
        .withColumn("day", F.to_date("slot"))
        .groupBy("site_name", "day")
        .agg(
            F.count(F.lit(1)).alias("n_slots"),
            F.count("occupancy_pct").alias("n_numeric"),
        )
        .withColumn("coverage", F.col("n_slots") / F.lit(float(SLOTS_PER_DAY)))
    )


def jumps(f: DataFrame) -> DataFrame:
    """Change in pct from the same site's fact exactly 30 minutes earlier (gaps never bridged)."""
    cur = numeric(f).select("site_name", "slot", "occupancy_pct")
    prev = numeric(f).select(
        "site_name",
        (F.col("slot") + F.expr("INTERVAL 30 MINUTES")).alias("slot"),
        F.col("occupancy_pct").alias("prev_pct"),
    )
    return cur.join(prev, ["site_name", "slot"]).select(
        "site_name", "slot", "prev_pct", "occupancy_pct",
        (F.col("occupancy_pct") - F.col("prev_pct")).alias("change"),
    )


def stale_sites(f: DataFrame) -> DataFrame:
    """Sites whose latest numeric fact is more than 24 hours older than the newest overall."""
    latest = numeric(f).groupBy("site_name").agg(F.max("slot").alias("last_slot")).persist()
    # One value: the newest slot overall, read once and used as a literal.
    newest = latest.agg(F.max("last_slot")).first()[0]
    if newest is None:
        return latest.select("site_name", "last_slot",
                             F.lit(None).cast("double").alias("hours_behind")).limit(0)
    t = F.lit(newest.isoformat(" ")).cast("timestamp_ntz")
    return latest.filter(F.col("last_slot") < t - F.expr("INTERVAL 24 HOURS")).select(
        "site_name", "last_slot", (tm.minutes_between(t, F.col("last_slot")) / 60.0)
        .alias("hours_behind"),
    )


def anomalies(f: DataFrame, min_group: int = 5, z_limit: float = 3.0) -> DataFrame:
    """Facts more than ``z_limit`` population standard deviations from their usual value.

    The usual value is the mean of the site's facts on the same day type
    (weekday / weekend) and time of day, in groups of at least ``min_group``.
    """
    day_type = F.when(tm.iso_weekday("slot") <= 5, F.lit("weekday")).otherwise(F.lit("weekend"))
    base = numeric(f).select(
        "site_name", "slot", "occupancy_pct",
        day_type.alias("_day_type"), tm.time_of_day("slot").alias("_tod"),
    )
    w = Window.partitionBy("site_name", "_day_type", "_tod")
    pct = F.col("occupancy_pct").cast("double")
    scored = base.select(
        "*",
        F.avg(pct).over(w).alias("group_mean"),
        F.stddev_pop(pct).over(w).alias("group_sd"),
        F.count(F.lit(1)).over(w).alias("_n"),
    )
    return scored.filter(
        (F.col("_n") >= min_group)
        & (F.col("group_sd") > 0)
        & (F.abs(pct - F.col("group_mean")) > z_limit * F.col("group_sd"))
    ).select(
        "site_name", "slot", "occupancy_pct", "group_mean", "group_sd",
        ((pct - F.col("group_mean")) / F.col("group_sd")).alias("z"),
    )


def percentiles(f: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile per site and time of day (rank error 1/accuracy)."""
    q = F.percentile_approx("occupancy_pct", [0.5, 0.9], accuracy)
    return (
        numeric(f)
        .withColumn("time_of_day", tm.time_of_day("slot"))
        .groupBy("site_name", "time_of_day")
        .agg(q.alias("_q"), F.count(F.lit(1)).alias("n_obs"))
        .select(
            "site_name", "time_of_day",
            F.col("_q")[0].cast("int").alias("p50"),
            F.col("_q")[1].cast("int").alias("p90"),
            "n_obs",
        )
    )


def site_map(f: DataFrame, venues: DataFrame) -> DataFrame:
    """Every venues row with its site's latest numeric fact (slot and pct), null when none."""
    key = tm.epoch_seconds("slot") * 128 + F.col("occupancy_pct")
    latest = numeric(f).groupBy("site_name").agg(F.max(key).alias("_key"))
    latest = latest.select(
        "site_name",
        tm.from_epoch_seconds(F.floor(F.col("_key") / 128)).alias("latest_slot"),
        (F.col("_key") % 128).cast("int").alias("occupancy_pct"),
    )
    return venues.select("site_name", "latitude", "longitude").join(latest, "site_name", "left")


def conflicting_captures(rows: DataFrame) -> DataFrame:
    """(site, slot) pairs whose distinct input rows carry two or more pct values (null counts)."""
    valid = typed(rows.select(*OBS_COLS).distinct()).filter(
        F.col("site_name").isNotNull() & F.col("as_of_ts").isNotNull()
    )
    return (
        valid.groupBy("site_name", "slot")
        .agg(
            F.countDistinct(F.coalesce(F.col("occupancy_pct"), F.lit(-1))).alias("n_values"),
            F.min("occupancy_pct").alias("min_pct"),
            F.max("occupancy_pct").alias("max_pct"),
            F.count(F.lit(1)).alias("n_rows"),
        )
        .filter(F.col("n_values") >= 2)
    )


def closure_counts(rows: DataFrame) -> DataFrame:
    """Per site and local day with a closure: closed rows and all rows (distinct rows)."""
    d = rows.select(*OBS_COLS).distinct().filter(
        F.col("site_name").isNotNull() & F.col("capacity_text").isNotNull()
    )
    return (
        d.withColumn("day", tm.parse_date_prefix("as_of"))
        .groupBy("site_name", "day")
        .agg(
            F.count(F.when(tx.is_closure("capacity_text"), True)).alias("n_closed"),
            F.count(F.lit(1)).alias("n_rows"),
        )
        .filter(F.col("n_closed") > 0)
    )


def badge_label_profile(rows: DataFrame) -> DataFrame:
    """Counts of capacity texts that are not clean percentages (repeats counted)."""
    return (
        rows.filter(tx.capacity_pct("capacity_text").isNull())
        .groupBy("capacity_text")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.countDistinct("site_name").alias("n_sites"),
        )
    )


def unlisted_sites(rows: DataFrame, venues: DataFrame) -> DataFrame:
    """Observed site names missing from the site list, with row counts and first/last as_of."""
    named = rows.filter(F.col("site_name").isNotNull())
    unlisted = named.join(venues.select("site_name").distinct(), "site_name", "left_anti")
    return unlisted.groupBy("site_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("as_of").alias("first_seen"),
        F.max("as_of").alias("last_seen"),
    )


def never_captured(venues: DataFrame, rows: DataFrame) -> DataFrame:
    """Listed site names that no occupancy row mentions."""
    seen = rows.select("site_name").filter(F.col("site_name").isNotNull()).distinct()
    return venues.select("site_name").distinct().join(seen, "site_name", "left_anti")


def approx_sites_per_day(rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct sites and exact rows per local day of ``as_of``."""
    return (
        rows.filter(F.col("site_name").isNotNull())
        .withColumn("day", tm.parse_date_prefix("as_of"))
        .filter(F.col("day").isNotNull())
        .groupBy("day")
        .agg(
            F.approx_count_distinct("site_name", rsd).alias("n_sites"),
            F.count(F.lit(1)).alias("n_rows"),
        )
    )


def crowded_streaks(f: DataFrame, threshold: int = 90) -> DataFrame:
    """Maximal runs of consecutive half-hour slots with pct >= ``threshold`` per site.

    A missing slot or a lower or null pct ends a streak; streaks may cross midnight.
    """
    crowded = f.filter(F.col("occupancy_pct") >= threshold).withColumn(
        "_idx", tm.slot_number("slot")
    )
    out = runs(crowded, ["site_name"], "_idx", [F.max("occupancy_pct").alias("peak_pct")])
    return out.select(
        "site_name",
        _slot_of(F.col("start_index")).alias("start_slot"),
        _slot_of(F.col("end_index")).alias("end_slot"),
        "n_slots",
        "peak_pct",
    )


def _slot_of(index: Column) -> Column:
    return tm.from_epoch_seconds(index * (tm.SLOT_MINUTES * 60))


def quiet_windows(cells: DataFrame, quiet_max: float = 30.0) -> DataFrame:
    """Longest run of adjacent quiet half hours (mean <= ``quiet_max``) per site and weekday."""
    hh = F.substring("time_of_day", 1, 2).cast("int")
    mm = F.substring("time_of_day", 4, 2).cast("int")
    quiet = cells.filter(F.col("mean_pct") <= quiet_max).withColumn(
        "_idx", F.floor((hh * 60 + mm) / tm.SLOT_MINUTES).cast("long")
    )
    best = longest_run(runs(quiet, ["site_name", "weekday"], "_idx", []), ["site_name", "weekday"])

    def hhmm(index: Column) -> Column:
        minutes = index * tm.SLOT_MINUTES
        return F.format_string("%02d:%02d", F.floor(minutes / 60), minutes % 60)

    return best.select(
        "site_name", "weekday",
        hhmm(F.col("start_index")).alias("start_time"),
        hhmm(F.col("end_index")).alias("end_time"),
        "n_slots",
    )


def fact_date_range(f: DataFrame) -> tuple | None:
    """(first, last) local date of any fact slot, or None when there are no facts."""
    row = f.agg(F.min(F.to_date("slot")).alias("lo"), F.max(F.to_date("slot")).alias("hi")).first()
    if row is None or row["lo"] is None:
        return None
    return row["lo"], row["hi"]


def expected_slots(spark, first_day, last_day) -> DataFrame:
    """The collection slots (07:00-22:30, every 30 minutes) of each date in a range."""
    days = spark.sql(
        "SELECT explode(sequence(DATE'{0}', DATE'{1}', INTERVAL 1 DAY)) AS day".format(
            first_day.isoformat(), last_day.isoformat()
        )
    )
    return days.select("day", F.explode(tm.day_slots("day")).alias("slot"))


def missing_slots(f: DataFrame, venues: DataFrame) -> DataFrame:
    """Expected (site, slot) captures with no fact, for every listed site name.

    Dates run from the first to the last fact date. A fact with a null pct
    still counts as observed.
    """
    spark = f.sparkSession
    # The fact keys serve both the date range and the comparison: computed once.
    observed = f.select("site_name", "slot").persist()
    span = fact_date_range(observed)
    names = venues.select("site_name").distinct()
    if span is None:
        return names.select("site_name", F.lit(None).cast("timestamp_ntz").alias("slot")).limit(0)
    first, last = span
    dates = F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 DAY"))
    calendar = F.flatten(F.transform(dates, lambda d: tm.day_slots(d)))
    grid = names.select("site_name", F.explode(calendar).alias("slot"))
    return grid.join(observed, ["site_name", "slot"], "left_anti")


def collection_outages(f: DataFrame) -> DataFrame:
    """Runs of consecutive expected slots, within one date, in which no site has a fact."""
    spark = f.sparkSession
    seen = f.select("slot").distinct().persist()
    span = fact_date_range(seen)
    schema = "start_slot timestamp_ntz, end_slot timestamp_ntz, n_slots int"
    if span is None:
        return spark.createDataFrame([], schema)
    grid = expected_slots(spark, *span)
    empty = grid.join(seen, "slot", "left_anti").withColumn("_idx", tm.slot_number("slot"))
    out = runs(empty, ["day"], "_idx", [])
    return out.select(
        _slot_of(F.col("start_index")).alias("start_slot"),
        _slot_of(F.col("end_index")).alias("end_slot"),
        "n_slots",
    )


def forward_fill(f: DataFrame) -> DataFrame:
    """A full 07:00-22:30 grid per (site, day) with facts, carrying the last numeric pct of the day.

    ``source_slot`` is the slot the value came from; no value crosses midnight.
    """
    days = f.select("site_name", F.to_date("slot").alias("day")).distinct()
    grid = days.select(
        "site_name", "day", F.explode(tm.day_slots("day")).alias("slot"),
        F.lit(None).cast("struct<pct:int,src:timestamp_ntz>").alias("_v"),
        F.lit(1).alias("_grid"),
    )
    sources = numeric(f).select(
        "site_name", F.to_date("slot").alias("day"), "slot",
        F.struct(F.col("occupancy_pct").alias("pct"), F.col("slot").alias("src")).alias("_v"),
        F.lit(0).alias("_grid"),
    )
    w = (
        Window.partitionBy("site_name", "day")
        .orderBy("slot", "_grid")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    both = grid.unionByName(sources).withColumn("_last", F.last("_v", ignorenulls=True).over(w))
    return both.filter(F.col("_grid") == 1).select(
        "site_name", "slot",
        F.col("_last.pct").alias("filled_pct"),
        F.col("_last.src").alias("source_slot"),
    )


def audit_sample(f: DataFrame, per_site: int = 20, seed: int = 0) -> DataFrame:
    """Up to ``per_site`` facts per site, each equally likely, repeatable for a seed.

    Each fact gets a pseudo-random key from a seeded hash of its (site, slot);
    the smallest keys of a site are kept.
    """
    keyed = f.withColumn("_h", F.xxhash64(F.lit(seed), "site_name", "slot"))
    w = Window.partitionBy("site_name").orderBy("_h", "slot")
    return keyed.withColumn("_rn", F.row_number().over(w)).filter(
        F.col("_rn") <= per_site
    ).select(*FACT_COLS)


def capacity_pressure(f: DataFrame, threshold: int = 80) -> DataFrame:
    """Per site and ISO week: numeric facts in the collection hours and the share at ``threshold``+."""
    rows = captures_in_window(numeric(f)).select(
        "site_name", tm.iso_week_start("slot").alias("week_start"), "occupancy_pct")
    return rows.groupBy("site_name", "week_start").agg(
        F.count(F.lit(1)).alias("n_obs"),
        F.count(F.when(F.col("occupancy_pct") >= threshold, True)).alias("n_pressed"),
    ).withColumn("pressed_share", F.col("n_pressed") / F.col("n_obs"))
