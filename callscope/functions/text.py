"""Text, map and numeric derivations on whole columns (built-in expressions only)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from callscope.functions.timeframes import col


def map_value(bag: str | Column, key: str) -> Column:
    """Value of ``key`` in a string map; NULL when the key or the map is absent."""
    return F.try_element_at(col(bag), F.lit(key))


def phone_suffix(phone: str | Column, width: int = 10) -> Column:
    """Last ``width`` characters of a phone number (the whole value if shorter)."""
    return F.right(col(phone), F.lit(width))


def keypress_steps(dtmf: str | Column) -> dict[str, Column]:
    """First, third and last character of the keys pressed, and the step count.

    Steps are characters, not tokens: ``'12,4'`` has first ``'1'``, third ``','``
    and two steps (commas + 1).  ``''`` has one step.  NULL input gives NULL.
    """
    d = col(dtmf)
    commas = F.length(d) - F.length(F.replace(d, F.lit(","), F.lit("")))
    return {
        "first_step": F.substring(d, 1, 1),
        "second_step": F.substring(d, 3, 1),
        "last_step": F.right(d, F.lit(1)),
        "total_steps": (commas + F.lit(1)).cast("int"),
    }


def split_tokens(text: str | Column, sep: str = ";") -> Column:
    """Tokens of a delimited list, untrimmed, empty tokens kept; NULL for NULL or ''."""
    t = col(text)
    return F.when(t.isNotNull() & (t != ""), F.split(t, F.lit(sep), -1))


def contains_ci(text: str | Column, pattern: str) -> Column:
    """Case-insensitive substring test in which ``_`` matches any one character."""
    return col(text).ilike(f"%{pattern}%")


def ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as a double; NULL when the denominator is 0 or NULL."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def rounded_ratio(num: str | Column, den: str | Column, scale: int = 1, digits: int = 2,
                  precision: int = 10) -> Column:
    """``round(scale * num / den, digits)`` of whole numbers that aren't negative, half up;
    NULL on zero.  It is rounded once, as a whole number of the last digit's units."""
    n, d = col(num).cast("long"), F.nullif(col(den).cast("long"), F.lit(0))
    units = F.call_function("div", n * F.lit(2 * scale * 10**digits) + d, d * F.lit(2))
    return (units.cast("decimal(20,0)") / F.lit(10**digits)).cast(f"decimal({precision},{digits})")


def handle_time_seconds(total_ms: str | Column, calls: str | Column) -> Column:
    """Average handle time: ms integer-divided by calls, in seconds to 2 places, half up.

    NULL when there are no calls or no duration.
    """
    calls_c = col(calls)
    per_call = F.call_function("div", col(total_ms), F.nullif(calls_c, F.lit(0)))
    return F.round(per_call.cast("decimal(20,0)") / F.lit(1000), 2).cast("decimal(20,2)")
