"""Column expressions.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sendlens import config as C


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- parsing


def lenient_int(c: Column | str) -> Column:
    """Parse exported counter text to a 32-bit integer, or NULL.

    White space is trimmed, the text is read as a decimal number (an exponent
    is allowed) and rounded half away from zero. Empty, unparseable or
    out-of-range text gives NULL: ' 1 ' -> 1, '1.0' -> 1, '2.5' -> 3,
    '1e1' -> 10, 'n/a' -> NULL, '3000000000' -> NULL. Numeric input is
    rounded the same way.
    """
    c = _col(c)
    as_decimal = F.trim(c.cast("string")).try_cast(T.DecimalType(38, 28))
    return F.round(as_decimal, 0).try_cast(T.IntegerType())


def strict_timestamp(c: Column | str, source_type: T.DataType | None = None) -> Column:
    """A wall-clock timestamp without time zone; invalid text fails the job.

    NULL stays NULL. Text is parsed with the ANSI rules; a value that is
    present but cannot be read raises an error at run time instead of
    silently turning into NULL. A timestamp with zone is converted to the
    session's wall clock.
    """
    c = _col(c)
    if isinstance(source_type, T.TimestampNTZType):
        return c
    if isinstance(source_type, (T.TimestampType, T.DateType)):
        return c.cast(T.TimestampNTZType())
    parsed = c.cast("string").try_cast(T.TimestampNTZType())
    return F.when(
        c.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit("invalid timestamp: "), c.cast("string"))),
    ).otherwise(parsed)


def strict_date(c: Column | str, source_type: T.DataType | None = None) -> Column:
    """The calendar date of a wall-clock time or date; invalid text fails the job."""
    c = _col(c)
    if isinstance(source_type, T.DateType):
        return c
    return F.to_date(strict_timestamp(c, source_type))


def month_start(c: Column | str) -> Column:
    """First day of the calendar month of a date or wall-clock timestamp."""
    return F.trunc(F.to_date(_col(c)), "month")


def day_bit(day: Column | str) -> Column:
    """A 64-bit value with only the bit of the date's day of month set (day 1 -> bit 0)."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.dayofmonth(_col(day)) - 1)


def distinct_days_in_month(day: Column | str) -> Column:
    """Aggregate: the number of distinct dates in a group whose dates share one month.

    The dates are OR-ed into a 31-bit day-of-month mask and its set bits are
    counted. This is exact when the grouping key fixes the month, and unlike
    a distinct count it is one fixed-width aggregate that combines map-side
    and needs one shuffle. A group without dates gives 0.
    """
    return F.coalesce(F.bit_count(F.bit_or(day_bit(day))), F.lit(0)).cast("long")


# ---------------------------------------------------------------- flags


def delivered_flag(receipt: Column | str) -> Column:
    """True for any receipt that is present, including 'false' and ''."""
    return _col(receipt).isNotNull()


def total_clicks(buttons: Column | str, links: Column | str) -> Column:
    """Button plus link clicks as a 64-bit sum; NULL when either is NULL."""
    return _col(buttons).cast("long") + _col(links).cast("long")


def clicked_flag(clicks: Column | str) -> Column:
    """True when clicks are positive; NULL clicks count as no click."""
    return F.coalesce(_col(clicks) > 0, F.lit(False))


# ---------------------------------------------------------------- bands


def activity_band(days: Column | str) -> Column:
    """Activity band code by active days: '0', '1-10' or '>10'. NULL days count as 0."""
    d = F.coalesce(_col(days), F.lit(0))
    return (
        F.when(d <= 0, F.lit(C.ACTIVITY_BANDS[0]))
        .when(d <= C.ACTIVE_MAX_DAYS, F.lit(C.ACTIVITY_BANDS[1]))
        .otherwise(F.lit(C.ACTIVITY_BANDS[2]))
    )


def activity_label(code: Column | str) -> Column:
    """Display label of an activity band code; NULL for any other text."""
    code = _col(code)
    expr = None
    for band, label in zip(C.ACTIVITY_BANDS, C.ACTIVITY_LABELS):
        expr = (F.when if expr is None else expr.when)(code == band, F.lit(label))
    return expr


def frequency_band(nudges: Column | str) -> Column:
    """Frequency band by messages: 'low' for 1-4, 'med' for 5-10, 'high' above 10."""
    n = _col(nudges)
    return (
        F.when(n <= C.LOW_MAX_NUDGES, F.lit("low"))
        .when(n <= C.MED_MAX_NUDGES, F.lit("med"))
        .otherwise(F.lit("high"))
    )


# ---------------------------------------------------------------- rates


def percent(n: Column | str, d: Column | str) -> Column:
    """100 * n / d rounded to one decimal, half away from zero; NULL when d is 0."""
    return F.round(F.try_divide(_col(n) * F.lit(100.0), _col(d)), 1)


def percent_half_even(n: Column | str, d: Column | str) -> Column:
    """100 * n / d in double precision, rounded to one decimal with ties to even.

    This is how a floating-point report rounds: the value is scaled by ten,
    rounded to the nearest even integer and scaled back.
    """
    raw = F.try_divide(_col(n) * F.lit(100), _col(d))
    return F.bround(raw * F.lit(10.0), 0) / F.lit(10.0)


def exact_mean_tenths(sum_tenths: Column | str, count: Column | str) -> Column:
    """Exact mean of one-decimal values, rounded to one decimal, half away from zero.

    The values are given as the sum of their integer tenths and their count,
    so the mean is computed in integer arithmetic and does not depend on the
    order in which partitions were added up. 0.1 and 6.6 give 3.4.
    """
    s = _col(sum_tenths).cast("long")
    n = _col(count).cast("long")
    rounded = F.try_divide(s * 2 + n, n * 2)
    return F.when(n > 0, F.floor(rounded) / F.lit(10.0))


# ---------------------------------------------------------------- costs

_COST_DECIMAL = T.DecimalType(12, 6)


def channel_cost(delivered: Column | str) -> Column:
    """Channel cost in whole dollars, exact: delivered * 0.010328, half away from zero."""
    exact = _col(delivered).cast(T.DecimalType(20, 0)) * F.lit(C.CHANNEL_PRICE).cast(_COST_DECIMAL)
    return F.round(exact, 0).cast("long")


def platform_cost(delivered: Column | str) -> Column:
    """Platform cost in whole dollars, exact: delivered * 0.01107 + 500, half away from zero."""
    exact = _col(delivered).cast(T.DecimalType(20, 0)) * F.lit(C.PLATFORM_PRICE).cast(_COST_DECIMAL)
    return F.round(exact + F.lit(C.PLATFORM_FEE), 0).cast("long")


def channel_cost_float(delivered: Column | str) -> Column:
    """Channel cost in double precision, tariff by tariff, rounded half to even."""
    d = _col(delivered)
    raw = d * F.lit(C.CHANNEL_SHARE_FULL) * F.lit(C.CHANNEL_RATE_FULL) + d * F.lit(
        C.CHANNEL_SHARE_REDUCED
    ) * F.lit(C.CHANNEL_RATE_REDUCED)
    return F.bround(raw, 0).cast("long")


def platform_cost_float(delivered: Column | str) -> Column:
    """Platform cost in double precision plus the monthly fee, rounded half to even."""
    d = _col(delivered)
    raw = d * F.lit(C.PLATFORM_SHARE) * F.lit(C.PLATFORM_RATE) + F.lit(float(C.PLATFORM_FEE))
    return F.bround(raw, 0).cast("long")


# ---------------------------------------------------------------- text


def month_label(month: Column | str, style: str = "short") -> Column:
    """English month label: 'short' gives 'Feb 25', 'long' gives 'Feb 2025', 'iso' '2025-02-01'."""
    pattern = {"short": "MMM yy", "long": "MMM yyyy", "iso": "yyyy-MM-dd"}[style]
    return F.date_format(_col(month), pattern)


def month_from_label(label: Column | str) -> Column:
    """The month a long label such as 'May 2025' names (first day); NULL when it names none."""
    return F.try_to_date(_col(label), "MMM yyyy")


def text_millions(n: Column | str) -> Column:
    """A volume in millions with one decimal: 2475248 -> '2.5M'; NULL stays NULL."""
    return F.concat(F.format_number(_col(n) / F.lit(1e6), 1), F.lit("M"))


def text_count(n: Column | str) -> Column:
    """A whole number with comma thousands separators: 12345 -> '12,345'."""
    return F.format_number(_col(n), 0)


def text_dollars(n: Column | str) -> Column:
    """Whole dollars with separators: 1937 -> '$1,937'; NULL stays NULL."""
    return F.concat(F.lit("$"), F.format_number(_col(n), 0))


def text_percent(x: Column | str) -> Column:
    """A percentage with one decimal: 66.7 -> '66.7%'; NULL stays NULL."""
    return F.concat(F.format_number(_col(x), 1), F.lit("%"))
