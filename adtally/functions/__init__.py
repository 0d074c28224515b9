"""Column functions of the ad reports. All are built-in Spark expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from adtally.settings import SNAPSHOT_URL_PREFIX

ColumnLike = Column | str


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ad_id(url: ColumnLike) -> Column:
    """The digits of the first ``id=<digits>&`` in a snapshot URL, or NULL.

    The match is unanchored and the ampersand is required; a URL without
    it yields NULL instead of failing.
    """
    digits = F.regexp_extract(_col(url), r"id=(\d+)&", 1)
    return F.nullif(digits, F.lit("")).try_cast("long")


def canonical_url(ad_id_col: ColumnLike) -> Column:
    """The archive's public address of an ad; all other URL parameters are dropped."""
    return F.concat(F.lit(SNAPSHOT_URL_PREFIX), _col(ad_id_col).cast("string"))


def wall_clock(text: ColumnLike) -> Column:
    """The first 19 characters of an ISO time as a wall-clock timestamp.

    The UTC offset is cut off, not applied; unparsable text gives NULL.
    """
    return F.substring(_col(text), 1, 19).try_cast("timestamp_ntz")


def digest(columns: list[str]) -> Column:
    """A 32-byte hash that is equal exactly when all columns are, with NULL apart from empty text."""
    texts = F.struct(*[F.col(c).cast("string").alias(c) for c in columns])
    return F.unhex(F.sha2(F.to_json(texts), 256))


def to_day(ts: ColumnLike) -> Column:
    """Calendar date of a wall-clock timestamp."""
    return F.to_date(_col(ts))


def inclusive_days(start: ColumnLike, end: ColumnLike) -> Column:
    """Number of days from start to end, both included; may be zero or negative."""
    return (F.datediff(_col(end), _col(start)) + 1).cast("long")


def fill_bounds(lower: ColumnLike, upper: ColumnLike) -> tuple[Column, Column]:
    """A missing bound takes the other's value; both missing stay NULL."""
    lo, hi = _col(lower), _col(upper)
    return F.coalesce(lo, hi), F.coalesce(hi, lo)


def midpoint(lower: ColumnLike, upper: ColumnLike) -> Column:
    """``(upper - lower) / 2 + lower`` in floating point; NULL if either is NULL."""
    lo, hi = _col(lower).cast("double"), _col(upper).cast("double")
    return (hi - lo) / 2 + lo


def to_base(amount: ColumnLike, units_per_base: ColumnLike) -> Column:
    """Convert an amount to the base currency: divide by units per one base unit."""
    return _col(amount).cast("double") / _col(units_per_base)


def per_day(amount: ColumnLike, days: ColumnLike) -> Column:
    """Even daily share of a lifetime total."""
    return _col(amount).cast("double") / _col(days)


def weighted(amount: ColumnLike, share: ColumnLike) -> Column:
    """An amount times a share given as a fraction (not a percentage)."""
    return _col(amount) * _col(share)


def blank_to_null(text: ColumnLike) -> Column:
    """Empty text to NULL, with no trimming."""
    return F.nullif(_col(text), F.lit(""))


def effective_end(stop: ColumnLike, active: ColumnLike, became_inactive: ColumnLike,
                  as_of: dt.date | Column) -> Column:
    """Last delivery date of an ad.

    A live or unswept ad runs to its stop date, or to ``as_of`` when it has
    no stop or stops later. An ad swept inactive ends at the earlier of its
    stop and the day it disappeared; with no such day it has no end.
    """
    stop_d, off_d = to_day(stop), to_day(became_inactive)
    as_of_c = as_of if isinstance(as_of, Column) else F.lit(as_of)
    live_end = F.when(stop_d.isNull() | (stop_d > as_of_c), as_of_c).otherwise(stop_d)
    ended = F.when(off_d.isNull(), F.lit(None).cast("date")).otherwise(F.least(stop_d, off_d))
    return F.when(_col(active).eqNullSafe(F.lit(False)), ended).otherwise(live_end)


def currently_running(stop: ColumnLike, active: ColumnLike, as_of: dt.date | Column) -> Column:
    """Whether a live or unswept ad is still delivering on ``as_of``."""
    stop_d = to_day(stop)
    as_of_c = as_of if isinstance(as_of, Column) else F.lit(as_of)
    live = ~_col(active).eqNullSafe(F.lit(False))
    return live & (stop_d.isNull() | (stop_d > as_of_c))


def wall_time(value: dt.datetime | None) -> Column:
    """A wall-clock timestamp literal that keeps its digits whatever the session time zone.

    A Python datetime passed to ``lit`` becomes an instant, and casting that
    to a wall-clock timestamp shifts it by the session's zone; going through
    text does not.
    """
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def run_clock(now: dt.datetime, days_back: int = 0) -> Column:
    """A fixed clock for stamps and look-backs, injected by the caller."""
    return wall_time(now - dt.timedelta(days=days_back))
