"""Time expressions that do not depend on the session time zone.

Calendar dates and window bounds are taken in UTC from the epoch offset of a
timestamp, so results are the same whatever ``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# H:MM:SS with an optional fraction: one or more hour digits, minutes and seconds
# 00-59, then optionally '.' and 1 to 6 digits.
HMS_PATTERN = r"^([0-9]+):([0-5][0-9]):([0-5][0-9](\.[0-9]{1,6})?)\z"


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def hms_seconds(text: Column | str) -> Column:
    """Seconds in an ``H:MM:SS[.ffffff]`` time code, or null when it does not parse.

    Outer spaces are stripped first. Hours may exceed 23 (``25:00:01.5`` is
    90001.5); anything else, such as ``x``, ``1:2``, ``-00:00:05`` or
    ``00:61:00``, gives null.
    """
    text = F.col(text) if isinstance(text, str) else text
    clean = F.trim(text)
    ok = clean.rlike(HMS_PATTERN)
    hours = F.regexp_extract(clean, HMS_PATTERN, 1).cast("double")
    minutes = F.regexp_extract(clean, HMS_PATTERN, 2).cast("double")
    seconds = F.regexp_extract(clean, HMS_PATTERN, 3).cast("double")
    return F.when(ok, hours * 3600.0 + minutes * 60.0 + seconds)
