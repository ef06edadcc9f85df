"""Scalar column helpers.

Every helper returns a ``Column`` built from built-in functions, so the
operators stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nz(c: ColumnOrName) -> Column:
    """A missing total counts as zero."""
    return F.coalesce(_col(c), F.lit(0))


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Floating-point division that is NULL on a zero or NULL denominator."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def round_half_away(c: ColumnOrName, places: int) -> Column:
    """Round a double to ``places`` decimals, halves away from zero.

    The value is scaled by ``10**places`` and that product is rounded to an
    integer, so ``1.005`` (stored just below 1.005) gives ``1.0`` and ``0.125``
    gives ``0.13``. NULL and NaN pass through.
    """
    scale = float(10**places)
    x = _col(c).cast("double")
    scaled = x * F.lit(scale)
    whole = F.signum(scaled) * F.floor(F.abs(scaled) + F.lit(0.5))
    return F.when(F.isnan(x), x).otherwise(whole / F.lit(scale))


def capped(c: ColumnOrName, cap: float | None) -> Column:
    """``least(value, cap)``; the value is coalesced first because Spark's
    ``least`` skips NULL arguments."""
    value = nz(c)
    return value if cap is None else F.least(value, F.lit(cap))


YEAR_10000 = 253402300800  # epoch seconds
SECONDS_IN_400_YEARS = 146097 * 86400


def epoch_seconds_ntz(ts: ColumnOrName) -> Column:
    """Whole epoch seconds of a ``TIMESTAMP_NTZ`` (wall clock taken as UTC)."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("SECOND", epoch, _col(ts))


def utc_text_from_epoch(seconds: ColumnOrName) -> Column:
    """Epoch seconds as ``YYYY-MM-DD HH:MM:SS+00:00``, independent of the session time zone.

    Years after 9999 keep all their digits: such times are moved back by whole 400-year
    cycles of the calendar, which repeat exactly, and the years are added to the text.
    """
    seconds = _col(seconds).cast("long")
    late = F.floor((seconds - F.lit(YEAR_10000)) / F.lit(SECONDS_IN_400_YEARS)) + 1
    cycles = F.when(seconds >= F.lit(YEAR_10000), late).otherwise(F.lit(0))
    start = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    wall = F.timestamp_add("SECOND", seconds - cycles * F.lit(SECONDS_IN_400_YEARS), start)
    year = F.when(cycles > 0, (F.year(wall) + cycles * 400).cast("string")).otherwise(F.date_format(wall, "yyyy"))
    return F.concat(year, F.date_format(wall, "-MM-dd HH:mm:ss"), F.lit("+00:00"))


def fixed_two_places(x: ColumnOrName) -> Column:
    """Two-decimal text of a double, rounding its exact binary value with halves up.

    Exact ties are the values whose eighth is an odd integer (0.125, 0.375,
    ...); ``format_string`` rounds those up. Everything else is formatted
    by ``format_number``, which rounds the exact binary value (1.005 is
    stored below 1.005 and gives ``1.00``).
    """
    v = _col(x).cast("double")
    eighths = v * F.lit(8.0)
    exact_tie = (eighths == F.floor(eighths)) & (F.pmod(F.floor(eighths), F.lit(2)) == 1)
    return F.when(exact_tie, F.format_string("%.2f", v)).otherwise(F.call_function("format_number", v, F.lit("0.00")))
