"""Estimates for half hours whose capture was lost, learned from other days and from rain.

Every estimate leaves out its own date: the sums of a group minus the date's
own share give the mean of the other dates without a pass per date. So the
estimates of captured half hours are as blind to their day as those of lost
ones, and their errors show what to expect there.

All sums are windows within a site, which holds at most 48 half hours a day;
the rows are dealt out by site once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions import time as tm

#: How many observations the mean of the next wider group counts for, from the site's mean inwards.
WIDER_WEIGHTS = {"site": 0.3, "time": 0.3, "like": 0.3, "cell": 16.0}
#: How many half hours without any rain effect are assumed on top of those seen.
NO_RAIN_EFFECT_WEIGHT = 10.0


def lost_captures(rows: DataFrame, venues: DataFrame) -> DataFrame:
    """(site_name, slot) of the expected captures of listed sites without any row.

    Expected is every slot of the collection hours on each date from the first
    to the last of ``rows``.
    """
    days = rows.agg(F.min(F.to_date("slot")).alias("first"), F.max(F.to_date("slot")).alias("last"))
    grid = days.filter("first is not null").select(F.explode(F.sequence("first", "last")).alias("day")).select(
        F.explode(tm.day_slots("day")).alias("slot"))
    sites = venues.select("site_name").distinct()
    # Every listed site is expected at every slot, so the result itself is of this size.
    return sites.crossJoin(F.broadcast(grid)).join(rows.select("site_name", "slot"), ["site_name", "slot"], "left_anti")


def _share(wet_sum: Column, wet: Column, dry_sum: Column, dry: Column) -> tuple[Column, Column]:
    """What a group of like half hours adds to the rain effect: weighted difference and weight."""
    n = wet + dry
    return F.when(n > 0, (wet_sum * dry - dry_sum * wet) / n).otherwise(0.0), F.when(n > 0, wet * dry / n).otherwise(0.0)


def estimates(rows: DataFrame, lost: DataFrame, rain: DataFrame) -> DataFrame:
    """``estimated_pct`` of every numeric row and every lost capture, with ``actual_pct`` if known.

    ``rows`` has site_name, slot, occupancy_pct and weather, one row per site and
    slot; ``rain`` has the rain of a site and slot in ``value``. The mean of the site at this weekday
    and time leans, the more the fewer dates it has, on that of all working days or
    weekends at this time, then of all days, of the site, and of all sites. The
    site's rain effect, from like half hours with and without rain, is added on top.
    """
    wettest = rain.groupBy("site_name", "slot").agg(F.max("value").alias("mm"))
    weather = F.when(F.col("mm") > 0, "wet").when(F.col("mm") == 0, "dry")
    known = rows.filter("occupancy_pct is not null").select("site_name", "slot", F.col("occupancy_pct").alias("pct"), "weather")
    blank = lost.join(wettest, ["site_name", "slot"], "left").select("site_name", "slot", F.lit(None).cast("int").alias("pct"), weather.alias("weather"))
    all_rows = known.unionByName(blank).withColumns({
        "day": F.to_date("slot"), "time": tm.time_of_day("slot"), "weekday": tm.iso_weekday("slot"), "weekend": tm.iso_weekday("slot") > 5,
    }).repartition("site_name")

    by_day = known.groupBy(F.to_date("slot").alias("day")).agg(F.sum("pct").alias("s"), F.count("pct").alias("n"))
    # One row per date.
    whole = by_day.agg(F.sum("s").alias("all_s"), F.sum("n").alias("all_n"))

    own, one = F.coalesce("pct", F.lit(0)), F.col("pct").isNotNull().cast("int")
    within = lambda *keys: Window.partitionBy("site_name", *keys)
    total = lambda c, *keys: F.coalesce(F.sum(c).over(within(*keys)), F.lit(0))
    is_wet = (one * (F.coalesce("weather", F.lit("")) == "wet").cast("int"))
    is_dry = (one * (F.coalesce("weather", F.lit("")) == "dry").cast("int"))

    like = ("weekend", "time")
    sums = all_rows.withColumns({
        "site_s": total(own) - total(own, "day"), "site_n": total(one) - total(one, "day"),
        "time_s": total(own, "time") - own, "time_n": total(one, "time") - one,
        "like_s": total(own, *like) - own, "like_n": total(one, *like) - one,
        "cell_s": total(own, "weekday", "time") - own, "cell_n": total(one, "weekday", "time") - one,
        "wet_s": total(own * is_wet, *like), "wet_n": total(is_wet, *like), "dry_s": total(own * is_dry, *like), "dry_n": total(is_dry, *like),
    })
    names = ("wet_s", "wet_n", "dry_s", "dry_n")
    with_it = _share(*[F.col(c) for c in names])
    others = dict(zip(names, (own * is_wet, is_wet, own * is_dry, is_dry)))
    without = _share(*[F.col(c) - part for c, part in others.items()])
    # Each group's share is dealt to its rows, so that a site's rows add up to all of its groups.
    rows_in_group = F.greatest(F.col("wet_n") + F.col("dry_n"), F.lit(1))
    for_rain = is_wet + is_dry
    sums = sums.withColumns({
        "gain": with_it[0] * for_rain / rows_in_group, "weight": with_it[1] * for_rain / rows_in_group,
        "gain_change": without[0] - with_it[0], "weight_change": without[1] - with_it[1],
        "wet_part": F.try_divide(F.col("wet_n") - is_wet, F.col("wet_n") + F.col("dry_n") - for_rain),
    })
    effect = (total("gain") + total("gain_change", "day")) / (total("weight") + total("weight_change", "day") + NO_RAIN_EFFECT_WEIGHT)
    sums = sums.withColumn("rain_effect", effect).join(F.broadcast(by_day), "day", "left").join(F.broadcast(whole))

    base = F.coalesce(F.try_divide(F.col("all_s") - F.coalesce("s", F.lit(0)), F.col("all_n") - F.coalesce("n", F.lit(0))), F.lit(50.0))
    for level, weight in WIDER_WEIGHTS.items():
        base = (F.col(f"{level}_s") + weight * base) / (F.col(f"{level}_n") + weight)
    wet_part = F.coalesce("wet_part", F.lit(0.0))
    rain_shift = F.when(F.col("weather") == "wet", F.col("rain_effect") * (1 - wet_part)).when(
        F.col("weather") == "dry", -F.col("rain_effect") * wet_part).otherwise(0.0)
    return sums.select(
        "site_name", "slot", F.col("pct").cast("int").alias("actual_pct"),
        F.greatest(F.lit(0.0), F.least(F.lit(100.0), base + rain_shift)).alias("estimated_pct"))
