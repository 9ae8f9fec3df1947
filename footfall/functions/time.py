"""Time column functions: local wall time, capture stamps and half-hour slots.

All results are zone-free ``TIMESTAMP_NTZ`` values computed without the
session time zone, so the jobs give the same answer whatever
``spark.sql.session.timeZone`` is set to (daylight-saving gaps included).
Local time is a fixed offset from UTC; the sites' zone has no daylight saving.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Offset of the sites' local time from UTC, in hours.
LOCAL_UTC_OFFSET_HOURS = 8

# Width of an occupancy / rainfall slot, and the collection hours (inclusive).
SLOT_MINUTES = 30
COLLECTION_START_MINUTE = 7 * 60
COLLECTION_END_MINUTE = 22 * 60 + 30

WALL_TIME_PATTERN = r"\A(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})\z"
DATE_PREFIX_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})"

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def instant_to_local(ts: Column | str, offset_hours: int = LOCAL_UTC_OFFSET_HOURS) -> Column:
    """Wall-clock time of an instant (``TIMESTAMP``) at a fixed UTC offset, as ``TIMESTAMP_NTZ``."""
    micros = F.unix_micros(_col(ts)) + F.lit(offset_hours * 3600 * 1_000_000)
    return F.timestamp_add("MICROSECOND", micros, F.expr(_EPOCH_NTZ))


def parse_instant_text(text: Column | str, offset_hours: int = LOCAL_UTC_OFFSET_HOURS) -> Column:
    """Local wall time of an ISO-8601 time string; null if it does not parse.

    Strings carrying a zone (``Z`` or ``+08:00``) are read as instants and
    converted; strings without one are taken as local wall time already.
    """
    text = _col(text)
    has_zone = text.rlike(r"(Z|[+-]\d{2}(:?\d{2})?)$")
    as_instant = instant_to_local(F.try_to_timestamp(text), offset_hours)
    as_wall = F.try_to_timestamp(text).cast("timestamp_ntz")
    wall_direct = parse_wall_time(F.regexp_replace(text, "T", " "))
    return F.when(has_zone, as_instant).otherwise(F.coalesce(wall_direct, as_wall))


def parse_wall_time(text: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text as ``TIMESTAMP_NTZ``; null for any other form or an impossible date."""
    text = _col(text)
    # Once the whole form matches, every field sits at a fixed position.
    parts = [F.substring(text, pos, width).cast("int")
             for pos, width in ((1, 4), (6, 2), (9, 2), (12, 2), (15, 2), (18, 2))]
    ok = text.rlike(WALL_TIME_PATTERN)
    return F.when(ok, F.try_make_timestamp_ntz(*parts))


def parse_date_prefix(text: Column | str) -> Column:
    """The valid ``yyyy-MM-dd`` date that a text begins with, else null."""
    text = _col(text)
    parts = [F.substring(text, pos, width).cast("int") for pos, width in ((1, 4), (6, 2), (9, 2))]
    ok = text.rlike(DATE_PREFIX_PATTERN)
    zero = F.lit(0)
    return F.when(ok, F.to_date(F.try_make_timestamp_ntz(*parts, zero, zero, zero)))


def format_wall_time(ts: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text of a ``TIMESTAMP_NTZ`` (fraction dropped)."""
    ts = _col(ts)
    text = F.format_string(
        "%04d-%02d-%02d %02d:%02d:%02d",
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts), F.second(ts),
    )
    return F.when(ts.isNotNull(), text)


def midnight(ts: Column | str) -> Column:
    """Start of the local day of a ``TIMESTAMP_NTZ``."""
    return F.to_date(_col(ts)).cast("timestamp_ntz")


def minute_of_day(ts: Column | str) -> Column:
    """Minutes since local midnight, ignoring seconds."""
    ts = _col(ts)
    return F.hour(ts) * 60 + F.minute(ts)


def round_to_slot(ts: Column | str, minutes: int = SLOT_MINUTES) -> Column:
    """Round a wall time to the nearest slot; an exact tie goes to the even slot of the day.

    07:15 gives 07:00 and 07:45 gives 08:00; 23:45 gives 00:00 of the next
    day. The arithmetic is exact (integer microseconds of the day), so
    07:15:00.000001 rounds up. ``minutes`` must divide a day into an even
    number of slots.
    """
    if (24 * 60) % minutes or ((24 * 60) // minutes) % 2:
        raise ValueError("slot width must divide a day into an even number of slots")
    ts = _col(ts)
    width = minutes * 60 * 1_000_000
    day = midnight(ts)
    into_day = F.timestamp_diff("MICROSECOND", day, ts)
    rest = into_day % width
    whole = ((into_day - rest) / width).cast("long")
    index = whole + (
        F.when(rest * 2 > width, F.lit(1))
        .when(rest * 2 == width, whole % 2)
        .otherwise(F.lit(0))
    )
    return F.timestamp_add("MICROSECOND", index * width, day)


def time_of_day(ts: Column | str) -> Column:
    """``HH:mm`` of a wall time."""
    ts = _col(ts)
    return F.when(ts.isNotNull(), F.format_string("%02d:%02d", F.hour(ts), F.minute(ts)))


def iso_weekday(day_or_ts: Column | str) -> Column:
    """ISO day of week of a date or wall time: Monday 1 to Sunday 7."""
    return F.weekday(F.to_date(_col(day_or_ts))) + 1


def iso_week_start(day_or_ts: Column | str) -> Column:
    """The Monday that starts the ISO week of a date or wall time."""
    day = F.to_date(_col(day_or_ts))
    return F.date_sub(day, F.weekday(day))


def in_collection_window(slot: Column | str,
                         start_minute: int = COLLECTION_START_MINUTE,
                         end_minute: int = COLLECTION_END_MINUTE) -> Column:
    """True when a slot's time of day lies in the collection hours, bounds included."""
    return minute_of_day(slot).between(start_minute, end_minute)


def day_slots(day: Column | str,
              start_minute: int = COLLECTION_START_MINUTE,
              end_minute: int = COLLECTION_END_MINUTE,
              step_minutes: int = SLOT_MINUTES) -> Column:
    """Array of the expected slot times of a date: 07:00 to 22:30 every 30 minutes by default."""
    base = F.to_date(_col(day)).cast("timestamp_ntz")
    offsets = F.sequence(F.lit(start_minute), F.lit(end_minute), F.lit(step_minutes))
    return F.transform(
        offsets, lambda m: base + F.make_dt_interval(F.lit(0), F.lit(0), m, F.lit(0))
    )


def minutes_between(later: Column | str, earlier: Column | str) -> Column:
    """Exact minutes from one ``TIMESTAMP_NTZ`` to another, as a double."""
    micros = F.timestamp_diff("MICROSECOND", _col(earlier), _col(later))
    return micros.cast("double") / 60_000_000.0


def epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds from 1970-01-01 00:00:00 to a ``TIMESTAMP_NTZ`` (zone-free)."""
    return F.timestamp_diff("SECOND", F.expr(_EPOCH_NTZ), _col(ts))


def from_epoch_seconds(seconds: Column | str) -> Column:
    """Inverse of :func:`epoch_seconds`."""
    return F.timestamp_add("SECOND", _col(seconds), F.expr(_EPOCH_NTZ))


def slot_number(slot: Column | str, minutes: int = SLOT_MINUTES) -> Column:
    """Index of a slot counted from the epoch, so adjacent slots differ by one."""
    return F.floor(epoch_seconds(slot) / (minutes * 60)).cast("long")


def local_to_instant(ts: Column | str, offset_hours: int = LOCAL_UTC_OFFSET_HOURS) -> Column:
    """The instant (``TIMESTAMP``) of a local wall time at a fixed UTC offset."""
    micros = F.timestamp_diff("MICROSECOND", F.expr(_EPOCH_NTZ), _col(ts))
    return F.timestamp_micros(micros - F.lit(offset_hours * 3600 * 1_000_000))
