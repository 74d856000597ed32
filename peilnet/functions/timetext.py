"""Time text: strict UTC parsing and Europe/Amsterdam local time with its offset."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only accepted landed time form: yyyy-MM-ddTHH:mm:ssZ.
STRICT_UTC_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$"
LOCAL_ZONE = "Europe/Amsterdam"
OPEN_END = "5000-01-01 00:00:00"


def strict_utc(text: Column | str) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ssZ`` text to a UTC ``timestamp_ntz``; any other text, or an impossible date, gives null."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.rlike(STRICT_UTC_PATTERN),
                  F.try_make_timestamp_ntz(
                      F.substring(text, 1, 4).cast("int"), F.substring(text, 6, 2).cast("int"),
                      F.substring(text, 9, 2).cast("int"), F.substring(text, 12, 2).cast("int"),
                      F.substring(text, 15, 2).cast("int"), F.substring(text, 18, 2).cast("decimal(8,6)")))


def lenient_utc(text: Column | str) -> Column:
    """Parse UTC text with or without ``T``, fraction and ``Z``; unparseable text gives null."""
    text = F.col(text) if isinstance(text, str) else text
    cleaned = F.regexp_replace(F.regexp_replace(text, "Z$", ""), "T", " ")
    return cleaned.try_cast("timestamp_ntz")


def local_time_text(utc: Column | str) -> Column:
    """Europe/Amsterdam wall time of a UTC instant as ``yyyy-MM-ddTHH:mm:ss+HH:00``.

    The offset is the difference between local and UTC wall time, so the text is right on both sides of a
    clock change and does not depend on the session time zone.
    """
    utc = F.col(utc) if isinstance(utc, str) else utc
    local = F.convert_timezone(F.lit("UTC"), F.lit(LOCAL_ZONE), utc)
    offset_hours = F.extract(F.lit("HOUR"), local - utc)
    return F.when(utc.isNotNull(), F.concat(
        F.regexp_replace(local.cast("string"), " ", "T"),
        F.format_string("+%02d:00", offset_hours)))


def utc_date_text(utc: Column | str) -> Column:
    """The UTC calendar date of an instant as ``yyyy-MM-dd``."""
    utc = F.col(utc) if isinstance(utc, str) else utc
    return F.to_date(utc).cast("string")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end`` (``timestamp_ntz``), floored; independent of the session zone."""
    start = F.col(start) if isinstance(start, str) else start
    end = F.col(end) if isinstance(end, str) else end
    gap = end - start
    total = (F.extract(F.lit("DAY"), gap).cast("decimal(20,6)") * 86400
             + F.extract(F.lit("HOUR"), gap) * 3600 + F.extract(F.lit("MINUTE"), gap) * 60
             + F.extract(F.lit("SECOND"), gap))
    return F.floor(total).cast("long")
