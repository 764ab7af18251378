"""Zone-free time arithmetic on ``TIMESTAMP_NTZ`` columns.

All conversions go through whole or fractional seconds counted from a
zone-less epoch, so results never depend on ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

def epoch() -> Column:
    """The zone-less epoch, 1970-01-01 00:00:00."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _elapsed(start: Column, end: Column) -> Column:
    """``end - start`` as an interval of seconds.  Unlike ``timestamp_diff``, which
    first places zone-free times in the session's zone, this never skips or
    repeats the hour of a clock change."""
    return (end - start).cast("interval second")


def epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds since the epoch, the fraction cut off (times after 1970)."""
    return _elapsed(epoch(), _col(ts)).cast("long")


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since the epoch."""
    return (_elapsed(epoch(), _col(ts)).cast("decimal(20,6)") * 1_000_000).cast("long")


def from_epoch_seconds(seconds: Column | str) -> Column:
    """The ``TIMESTAMP_NTZ`` that lies ``seconds`` after the epoch."""
    return F.timestamp_add("SECOND", _col(seconds), epoch())


def from_epoch_micros(micros: Column | str) -> Column:
    """The ``TIMESTAMP_NTZ`` that lies ``micros`` microseconds after the epoch."""
    return F.timestamp_add("MICROSECOND", _col(micros), epoch())


def truncate(ts: Column | str, unit_seconds: int) -> Column:
    """Start of the ``unit_seconds``-long slot holding ``ts`` (minute: 60, hour: 3600)."""
    secs = epoch_seconds(ts)
    return from_epoch_seconds(F.floor(secs / F.lit(unit_seconds)) * F.lit(unit_seconds))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in seconds, with the fraction (a double)."""
    return _elapsed(_col(start), _col(end)).cast("decimal(20,6)").cast("double")


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in whole elapsed seconds, the way SQL's TIMESTAMPDIFF counts."""
    return _elapsed(_col(start), _col(end)).cast("long")


def timestamp_text(ts: Column | str, fraction_digits: int = 6) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` with so many digits of the second's fraction, in no zone."""
    text = _col(ts).cast("string")  # the fraction without its last zeros, if there is one
    if not fraction_digits:
        return F.substring(text, 1, 19)
    fraction = F.rpad(F.substring(text, 21, fraction_digits), fraction_digits, "0")
    return F.concat(F.substring(text, 1, 19), F.lit("."), fraction)


@dataclass(frozen=True)
class RelativeWindow:
    """A span of seconds relative to an anchor, both ends included.

    A negative period ``p`` means ``[p, 0]`` (before the anchor), a positive
    one ``[0, p]`` (after it).  The label names it in output columns:
    ``before_180s``, ``after_180s``.
    """

    label: str
    lo: int
    hi: int

    @classmethod
    def from_period(cls, period: int) -> "RelativeWindow":
        side = "before" if period < 0 else "after"
        return cls(f"{side}_{abs(period)}s", min(period, 0), max(period, 0))

    def contains(self, offset: Column) -> Column:
        return offset.between(self.lo, self.hi)


def windows_for(periods) -> list[RelativeWindow]:
    """Relative windows for signed periods, e.g. ``(-180, 180, -3600)``."""
    wins = [RelativeWindow.from_period(int(p)) for p in periods]
    labels = [w.label for w in wins]
    if len(set(labels)) != len(labels):
        raise ValueError(f"periods give repeated window labels: {labels}")
    return wins


#: The three windows of the connectivity report: three minutes before,
#: three minutes after and one hour before the order.
REPORT_PERIODS = (-180, 180, -3600)
