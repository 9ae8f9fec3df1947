"""Capacity-badge text functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space stripped from both ends of a cleaned badge: every Unicode space
# character plus the four separators U+001C to U+001F.
_EDGE_SPACE = r"(?U)^[\s\x{1c}-\x{1f}]+|[\s\x{1c}-\x{1f}]+$"

# A clean percentage: one to three ASCII digits and nothing else.
_PCT_PATTERN = r"\A[0-9]{1,3}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_edge_space(text: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (and U+001C-U+001F)."""
    return F.regexp_replace(_col(text), _EDGE_SPACE, "")


def clean_capacity(badge: Column | str) -> Column:
    """Badge text to capacity text: drop every ``%``, then every lowercase ``full``, then edge space.

    Case is kept and nothing is cast: ``45% Full`` becomes ``45 Full``.
    """
    text = F.replace(_col(badge), F.lit("%"), F.lit(""))
    text = F.replace(text, F.lit("full"), F.lit(""))
    return strip_edge_space(text)


def capacity_pct(capacity_text: Column | str) -> Column:
    """Occupancy percentage of a capacity text: an int 0-100 for 1-3 ASCII digits, else null."""
    text = _col(capacity_text)
    value = F.when(text.rlike(_PCT_PATTERN), text.cast("int"))
    return F.when(value.between(0, 100), value)


def is_closure(capacity_text: Column | str) -> Column:
    """True when the trimmed, lower-cased text contains the word ``closed``."""
    return F.lower(strip_edge_space(_col(capacity_text))).rlike(r"(?U)\bclosed\b")
