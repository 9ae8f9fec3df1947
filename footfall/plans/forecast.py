"""Occupancy forecast for the last days of data, learned from the earlier days.

The model is a robust seasonal profile: the median training pct of the
site on the same kind of day (Monday-Friday or weekend) at the same time of
day, falling back to the site's median at that time, the site's median, and
the overall median. Medians suit the error measure (absolute error) and
ignore one-off spikes. Rain enters as a per-site shift: the median
residual of wet training slots minus that of dry ones, applied to test slots
labelled wet. The fewer such slots a site has, the less of its shift counts.

Everything is grouped aggregation and equi-joins on the site key; exact
medians of integer percentages keep a count per distinct value (at most
101 per group), so memory per group is bounded whatever the history length.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions import time as tm
from footfall.plans.occupancy import numeric

FORECAST_COLS = "site_name string, slot timestamp_ntz, predicted_pct double, actual_pct int"


def _rows(ow: DataFrame) -> DataFrame:
    return numeric(ow).select(
        "site_name", "slot", F.col("occupancy_pct").alias("pct"), "weather",
        F.to_date("slot").alias("day"),
        (tm.iso_weekday("slot") >= 6).alias("weekend"),
        tm.time_of_day("slot").alias("time_of_day"),
    )


def split_day(ow: DataFrame, test_days: int = 7) -> dt.date | None:
    """First local date of the test period: ``test_days`` days up to the latest fact date.

    The latest date is taken over all facts, a closure (no pct) included.
    """
    last = ow.agg(F.max(F.to_date("slot"))).first()[0]
    return None if last is None else last - dt.timedelta(days=test_days - 1)


def forecast(ow: DataFrame, test_days: int = 7, half_weight_rows: int = 20) -> DataFrame:
    """Predicted and actual pct of every numeric test slot (the last ``test_days`` dates).

    ``ow`` is occupancy labelled with weather (``site_name``, ``slot``,
    ``occupancy_pct``, ``weather``). Only rows dated before the test period
    train the model; a test row contributes only its weather label. Half of a
    site's rain shift counts at ``half_weight_rows`` wet or dry training rows,
    whichever are fewer, and nearly all of it at many.
    """
    # The labelled facts feed the split, the overall median and the model: computed once.
    ow = ow.select("site_name", "slot", "occupancy_pct", "weather").persist()
    first_test = split_day(ow, test_days)
    if first_test is None:
        return ow.sparkSession.createDataFrame([], FORECAST_COLS)
    rows = _rows(ow)
    train = rows.filter(F.col("day") < F.lit(first_test))
    test = rows.filter(F.col("day") >= F.lit(first_test))

    cell = train.groupBy("site_name", "weekend", "time_of_day").agg(
        F.median("pct").alias("p_cell"))
    by_time = train.groupBy("site_name", "time_of_day").agg(F.median("pct").alias("p_time"))
    by_site = train.groupBy("site_name").agg(F.median("pct").alias("p_site"))
    overall = train.agg(F.median("pct")).first()[0]

    residual = train.join(cell, ["site_name", "weekend", "time_of_day"]).select(
        "site_name", "weather", (F.col("pct") - F.col("p_cell")).alias("res"))
    wet, dry = F.col("weather") == "wet", F.col("weather") == "dry"
    rain = residual.filter(wet | dry).groupBy("site_name").agg(
        F.median(F.when(wet, F.col("res"))).alias("wet_res"),
        F.median(F.when(dry, F.col("res"))).alias("dry_res"),
        F.count(F.when(wet, True)).alias("n_wet"),
        F.count(F.when(dry, True)).alias("n_dry"),
    ).withColumn("n", F.least("n_wet", "n_dry")).select(
        "site_name",
        ((F.col("wet_res") - F.col("dry_res")) * F.col("n") / (F.col("n") + half_weight_rows))
        .alias("rain_shift"))

    joined = (
        test.join(cell, ["site_name", "weekend", "time_of_day"], "left")
        .join(by_time, ["site_name", "time_of_day"], "left")
        .join(by_site, ["site_name"], "left")
        .join(rain, ["site_name"], "left")
    )
    base = F.coalesce("p_cell", "p_time", "p_site", F.lit(overall).cast("double"))
    shift = F.when(F.col("weather") == "wet", F.coalesce("rain_shift", F.lit(0.0))).otherwise(0.0)
    predicted = F.least(F.lit(100.0), F.greatest(F.lit(0.0), base + shift))
    return joined.select(
        "site_name", "slot",
        F.coalesce(predicted, F.lit(0.0)).cast("double").alias("predicted_pct"),
        F.col("pct").cast("int").alias("actual_pct"),
    )


def seasonal_mean_baseline(ow: DataFrame, test_days: int = 7) -> DataFrame:
    """The baseline forecast: training mean per site, weekday and time of day.

    Falls back to the site's training mean, then the overall one. Used to
    judge :func:`forecast`.
    """
    first_test = split_day(ow, test_days)
    if first_test is None:
        return ow.sparkSession.createDataFrame([], FORECAST_COLS)
    rows = _rows(ow).withColumn("weekday", tm.iso_weekday("slot"))
    train = rows.filter(F.col("day") < F.lit(first_test))
    test = rows.filter(F.col("day") >= F.lit(first_test))
    cell = train.groupBy("site_name", "weekday", "time_of_day").agg(F.avg("pct").alias("p1"))
    site = train.groupBy("site_name").agg(F.avg("pct").alias("p2"))
    overall = train.agg(F.avg("pct")).first()[0]
    out = test.join(cell, ["site_name", "weekday", "time_of_day"], "left").join(
        site, ["site_name"], "left")
    return out.select(
        "site_name", "slot",
        F.coalesce("p1", "p2", F.lit(overall).cast("double")).alias("predicted_pct"),
        F.col("pct").cast("int").alias("actual_pct"),
    )


def mean_absolute_error(predictions: DataFrame) -> float | None:
    """Mean of |predicted_pct - actual_pct| over all rows."""
    return predictions.agg(
        F.avg(F.abs(F.col("predicted_pct") - F.col("actual_pct")))
    ).first()[0]
