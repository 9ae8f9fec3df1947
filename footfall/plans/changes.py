"""What is more than chance: lasting changes of a site's occupancy, and how sure its rain effect is.

Both work on one site at a time inside a task. A site has at most 48 facts a
day, so what a task holds is bounded by the calendar.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions import time as tm
from footfall.plans.occupancy import numeric

#: Days in the shortest stretch, and by how much costs must differ to count.
LEAST_DAYS, SAME_COST = 7, 1e-6
#: Resamples of a site's days; the share below an end of the interval is then within 0.2 points of 2.5 percent (one deviation).
RESAMPLES, TOGETHER = 8000, 500
STRETCHES = "site_name string, first_day date, last_day date, n_days int, level double, shift double"
INTERVALS = "site_name string, effect double, low double, high double, n_days long"


def best_cuts(values: np.ndarray) -> list[int]:
    """Where to cut a series so that squared differences from each stretch's mean, plus a price per cut, are least.

    The price is 4 ln(n) times the noise, half the mean squared difference of
    neighbours. Of equally cheap ways the one with fewer cuts wins, then the one
    whose first differing cut comes earlier.
    """
    n = len(values)
    if n < 2 * LEAST_DAYS:
        return []
    price = 4 * np.log(n) * np.mean(np.diff(values) ** 2) / 2
    values = values - values.mean()
    sums, squares = (np.r_[0, np.cumsum(v)] for v in (values, values**2))

    def spread(first: int, ends: np.ndarray) -> np.ndarray:
        return np.maximum(squares[ends] - squares[first] - (sums[ends] - sums[first]) ** 2 / (ends - first), 0)

    # after[c][i]: least cost of the days from i on with c cuts, without their price.
    after = [np.r_[[spread(i, np.array([n]))[0] for i in range(n - LEAST_DAYS + 1)], np.full(LEAST_DAYS, np.inf)]]
    best, cuts = after[0][0], 0
    while (len(after) + 1) * LEAST_DAYS <= n and len(after) * price < best - SAME_COST:
        now = np.full(n + 1, np.inf)
        for i in range(n - (len(after) + 1) * LEAST_DAYS + 1):
            ends = np.arange(i + LEAST_DAYS, n - len(after) * LEAST_DAYS + 1)
            now[i] = (spread(i, ends) + after[-1][ends]).min()
        after.append(now)
        if now[0] + (len(after) - 1) * price < best - SAME_COST:
            best, cuts = now[0] + (len(after) - 1) * price, len(after) - 1
    found, first, left = [], 0, after[cuts][0] + SAME_COST
    for c in range(cuts, 0, -1):
        ends = np.arange(first + LEAST_DAYS, n - c * LEAST_DAYS + 1)
        cost = spread(first, ends)
        at = int(np.argmax(cost + after[c - 1][ends] <= left))
        found.append(int(ends[at]))
        first, left = found[-1], left - cost[at]
    return found


def _stretches(days: pd.DataFrame) -> pd.DataFrame:
    days = days.sort_values("day")
    value = days["value"].to_numpy()
    edges = [0, *best_cuts(value), len(days)]
    levels = [value[a:b].mean() for a, b in zip(edges, edges[1:])]
    return pd.DataFrame({
        "site_name": days["site_name"].iloc[0], "first_day": days["day"].iloc[edges[:-1]].to_numpy(),
        "last_day": days["day"].iloc[[e - 1 for e in edges[1:]]].to_numpy(), "n_days": np.diff(edges),
        "level": levels, "shift": [None, *np.diff(levels)],
    })


def occupancy_shifts(facts: DataFrame) -> DataFrame:
    """Each site's stretches of days at one level of occupancy, apart from its usual week.

    ``level`` is the mean deviation from the site's mean at that weekday and time
    of day, ``shift`` the change from the stretch before.
    """
    pct = F.col("occupancy_pct").cast("double")
    usual = F.avg(pct).over(Window.partitionBy("site_name", tm.iso_weekday("slot"), tm.time_of_day("slot")))
    days = numeric(facts).repartition("site_name").select("site_name", F.to_date("slot").alias("day"), (pct - usual).alias("deviation"))
    return days.groupBy("site_name", "day").agg(F.avg("deviation").alias("value")).groupBy("site_name").applyInPandas(_stretches, STRETCHES)


def _rain_effects(sums: np.ndarray) -> np.ndarray:
    """Rain coefficient with one intercept per time of day; ``sums`` has wet n, wet pct, dry n and dry pct by time in its last two axes."""
    wet, wet_pct, dry, dry_pct = np.moveaxis(sums, -2, 0)
    n = np.maximum(wet + dry, 1)
    weight = (wet * dry / n).sum(axis=-1)
    gain = ((wet_pct * dry - dry_pct * wet) / n).sum(axis=-1)
    return np.divide(gain, weight, out=np.full_like(gain, np.nan), where=weight > 0)


def rain_effect_interval(days: np.ndarray, seed: int) -> tuple[float, float, float]:
    """The effect, and the ends between which 95 percent of the effects of resampled days lie.

    ``days`` has a row per date, with the sums that ``_rain_effects`` takes.
    """
    dice, n = np.random.default_rng(seed), len(days)
    flat, found = days.reshape(n, -1), []
    for _ in range(0, RESAMPLES, TOGETHER):
        drawn = dice.multinomial(n, np.full(n, 1 / n), TOGETHER).astype(float)
        found.append(_rain_effects((drawn @ flat).reshape(TOGETHER, *days.shape[1:])))
    # Equal effects may differ in their last digits.
    effects = np.concatenate(found).round(9)
    effects = effects[~np.isnan(effects)]
    low, high = np.quantile(effects, 0.025, method="inverted_cdf"), -np.quantile(-effects, 0.025, method="inverted_cdf")
    return float(_rain_effects(days.sum(axis=0))), float(low), float(high)


def rain_effect_intervals(rows: DataFrame, seed: int = 0) -> DataFrame:
    """Each site's rain effect with a 95 percent interval from resampled days; sites without an effect are left out.

    ``rows`` has site_name, slot, occupancy_pct and weather. Whole days are drawn,
    since the half hours of a day are alike. The same seed gives the same result.
    """

    def interval(own: pd.DataFrame) -> pd.DataFrame:
        site = own["site_name"].iloc[0]
        day, time = (np.unique(own[c], return_inverse=True)[1] for c in ("day", "time"))
        sums, wet = np.zeros((day.max() + 1, 4, time.max() + 1)), own["weather"].to_numpy() == "wet"
        np.add.at(sums, (day, np.where(wet, 0, 2), time), 1)
        np.add.at(sums, (day, np.where(wet, 1, 3), time), own["occupancy_pct"].to_numpy(float))
        if np.isnan(_rain_effects(sums.sum(axis=0))):
            return pd.DataFrame(columns=["site_name", "effect", "low", "high", "n_days"])
        found = rain_effect_interval(sums, zlib.crc32(f"{seed} {site}".encode()))
        return pd.DataFrame([(site, *found, len(sums))], columns=["site_name", "effect", "low", "high", "n_days"])

    known = numeric(rows).filter(F.col("weather").isin("wet", "dry")).select(
        "site_name", "occupancy_pct", "weather", F.datediff(F.to_date("slot"), F.lit("1970-01-01")).alias("day"), tm.minute_of_day("slot").alias("time"))
    return known.groupBy("site_name").applyInPandas(interval, INTERVALS)
