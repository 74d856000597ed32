"""Text helpers: list literals held in cells, registry codes, decimal text, dates in error messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED = r"""('[^']*'|"[^"]*")"""
# A list literal of quoted strings: [ 'a', "b" ], possibly empty; anything else (tuples, None, trailing
# commas, missing brackets) does not match.
QUOTED_LIST_PATTERN = rf"^\s*\[\s*({_QUOTED}(\s*,\s*{_QUOTED})*)?\s*\]\s*$"
# A calendar date as it appears in registry error texts.
DATE_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
# A monitored tube's location code: the well id GMW + 12 digits, a dash and a three-digit tube number.
TUBE_CODE_PATTERN = r"^(GMW[0-9]{12})-([0-9]{3})$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def quoted_list(text: Column | str) -> Column:
    """Parse a cell holding a list of quoted strings into ``array<string>``; malformed text gives null."""
    text = _col(text)
    return F.when(text.rlike(QUOTED_LIST_PATTERN), F.from_json(text, "array<string>"))


def tube_code(gmw_bro_id: Column | str, tube_number: Column | str) -> Column:
    """Location code ``{gmw}-{tube:03d}``; null when either part is null."""
    gmw, tube = _col(gmw_bro_id), _col(tube_number)
    return F.when(gmw.isNotNull() & tube.isNotNull(), F.concat(gmw, F.lit("-"), F.format_string("%03d", tube)))


def decimal_text(x: Column | str) -> Column:
    """Shortest plain decimal text of a double (``92993.3``, ``92993.0``), never scientific notation."""
    x = _col(x)
    digits = F.regexp_replace(x.try_cast("decimal(38,12)").cast("string"), "0+$", "")
    return F.regexp_replace(digits, r"\.$", ".0")


def all_dates(text: Column | str) -> Column:
    """Every ``dddd-dd-dd`` substring, in order of appearance."""
    return F.regexp_extract_all(_col(text), F.lit(DATE_PATTERN), 0)


def date_part(text: Column | str) -> Column:
    """The text before the first ``T`` or space: the date part of a date or datetime text."""
    return F.regexp_extract(_col(text), r"^([^T ]*)", 1)
