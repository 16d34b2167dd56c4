"""Truncation of measured values (durations, lengths, coordinates).

The warehouse model stores these as whole numbers: loading truncates toward
zero, so 152.92036 becomes 152 and -73.99 becomes -73. ``floor`` and a cast to
``decimal(18,0)`` would both be wrong for one sign or the other.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def truncate_whole(x: Column | str, to: str = "decimal(18,0)") -> Column:
    """Truncate toward zero to a whole number, returned as type ``to``."""
    return _col(x).cast("bigint").cast(to)


def truncate_decimal(x: Column | str, places: int, to: str | None = None) -> Column:
    """Truncate toward zero at ``places`` decimal places.

    Doubles go through their shortest decimal text first, so a logged
    327.3363 stays 327.3363 instead of becoming 327.33629999.
    """
    c = _col(x)
    exact = c.cast("string").cast("decimal(38,18)")
    cut = F.when(exact >= 0, F.floor(exact, F.lit(places))).otherwise(F.ceil(exact, F.lit(places)))
    return cut.cast(to or f"decimal(28,{places})")
