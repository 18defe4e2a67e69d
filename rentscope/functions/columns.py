"""Column expressions shared by the operators.

Everything here builds a ``Column`` from built-in functions, so it stays in
the JVM and inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes SQL NULL; every other value passes through."""
    return F.nanvl(col(c), F.lit(None).cast("double"))


def abs_gap(a: str | Column, b: str | Column) -> Column:
    """``|a - b|``, null when either side is null."""
    return F.abs(col(a) - col(b))


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den``, null when either is null or the denominator is zero."""
    return F.try_divide(col(num), col(den))


def percentage_error(actual: str | Column, predicted: str | Column) -> Column:
    """Absolute percentage error ``100 |y - p| / |y|``; null when ``y`` is 0 or null."""
    return F.try_divide(F.abs(col(actual) - col(predicted)) * F.lit(100.0), F.abs(col(actual)))


def micros_since_epoch(ts: str | Column) -> Column:
    """Microseconds since 1970-01-01 of a zone-less timestamp, from its calendar fields (no zone involved)."""
    ts = col(ts)
    days = F.unix_date(F.to_date(ts)).cast("long")
    seconds = F.extract(F.lit("SECOND"), ts)  # seconds with their fraction, decimal(8, 6)
    return (days * F.lit(86_400_000_000) + F.hour(ts).cast("long") * F.lit(3_600_000_000)
            + F.minute(ts).cast("long") * F.lit(60_000_000) + (seconds * F.lit(1_000_000)).cast("long"))


def asc_key(c: str | Column) -> list[Column]:
    """Ascending, nulls last, as components of a struct sort key."""
    c = col(c)
    return [c.isNull(), c]


def desc_time_key(ts: str | Column) -> list[Column]:
    """Latest first, nulls last, as components of a struct sort key."""
    ts = col(ts)
    return [ts.isNull(), -micros_since_epoch(ts)]


def sort_key(parts: Iterable[Column]) -> Column:
    """A struct whose natural ordering is the wanted row ordering."""
    parts = list(parts)
    return F.struct(*[p.alias(f"k{i}") for i, p in enumerate(parts)])


def keyword_flag(text: str | Column, terms: Sequence[str]) -> Column:
    """1 when ``text`` contains any term as an exact, case-sensitive substring, else 0."""
    text = col(text)
    hit = None
    for term in terms:
        cond = text.contains(F.lit(term))
        hit = cond if hit is None else (hit | cond)
    if hit is None:
        return F.lit(0)
    return F.coalesce(hit.cast("int"), F.lit(0))


def equal_width_bin(value: str | Column, low: float | Column, width: float | Column,
                    bins: int, high: float | Column | None = None) -> Column:
    """1-based bin of ``value`` among ``bins`` half-open bins starting at ``low``.

    Bin ``i`` holds ``low + (i-1)*width <= v < low + i*width``, the edges being
    computed exactly that way; ``high`` (the last upper edge unless given)
    belongs to the last bin.  Values outside the range and nulls give null.
    """
    v = col(value)
    low = low if isinstance(low, Column) else F.lit(float(low))
    width = width if isinstance(width, Column) else F.lit(float(width))
    high_c = (high if isinstance(high, Column) else F.lit(float(high))) if high is not None \
        else low + width * F.lit(float(bins))
    guess = F.floor(F.try_divide(v - low, width)).cast("long")
    # Division can land one bin off near an edge; correct against the edges themselves.
    fixed = (F.when(v < low + guess.cast("double") * width, guess - 1)
             .when(v >= low + (guess + 1).cast("double") * width, guess + 1)
             .otherwise(guess))
    idx = fixed + 1
    return (F.when(v.isNull(), None)
            .when(width == 0, F.when(v == low, F.lit(1)))
            .when(v == high_c, F.lit(bins))
            .when((idx >= 1) & (idx <= bins), idx)
            .cast("int"))


def text_value(c: str | Column, dtype: str) -> Column:
    """Text form of a value: whole numbers without a fraction, booleans as true/false."""
    c = col(c)
    if dtype in ("double", "float"):
        return F.when(c.isNull(), None).when(c == F.floor(c), F.floor(c).cast("string")) \
            .otherwise(c.cast("string"))
    return c.cast("string")


def round_half_even(c: str | Column, digits: int = 0) -> Column:
    """Round to ``digits`` decimals, halves to even, on the binary value (scale, round, unscale)."""
    scale = float(10 ** digits)
    return F.rint(col(c) * F.lit(scale)) / F.lit(scale)
