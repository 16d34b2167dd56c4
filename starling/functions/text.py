"""String expressions: byte widths, listener state codes and device platforms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def byte_length(x: Column | str) -> Column:
    """Length in bytes of the UTF-8 encoding ('Ø' counts two)."""
    return F.octet_length(_col(x))


def listener_state(location: Column | str) -> Column:
    """State code after the last comma of a location such as 'Kingston, FL'.

    Blanks around it are removed; a metro area spanning states keeps its joined
    codes ('KY-GA'). A NULL location or one with no comma gives NULL.
    """
    loc = _col(location)
    return F.when(F.instr(loc, ",") > 0, F.trim(F.substring_index(loc, ",", -1)))


# Device platforms, tested in this order by case-sensitive substring of the
# user agent: (substring, platform).
PLATFORM_RULES = [
    ("iPhone", "iphone"),
    ("Macintosh", "mac"),
    ("Windows", "windows"),
    ("Linux", "linux"),
]


def platform_of(user_agent: Column | str) -> Column:
    """Device platform read from a user agent; 'other' if no rule holds, 'unknown' for NULL."""
    ua = _col(user_agent)
    expr = F.when(ua.isNull(), F.lit("unknown"))
    for needle, name in PLATFORM_RULES:
        expr = expr.when(ua.contains(needle), F.lit(name))
    return expr.otherwise(F.lit("other"))
