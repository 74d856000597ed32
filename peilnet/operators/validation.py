"""Record validation as column expressions: an ``errors`` array of (path, rule) per row, then a split.

A record is checked at every depth in one pass. Valid and rejected rows are disjoint and together equal the
input, so nothing is lost when one record fails.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ERROR_DDL = "array<struct<path:string,rule:string>>"
REQUIRED = "required"


def _error(path: Column | str, rule: str) -> Column:
    path_col = F.lit(path) if isinstance(path, str) else path
    return F.struct(path_col.alias("path"), F.lit(rule).alias("rule"))


def required(path: str | Column, value: Column) -> Column:
    """One error when ``value`` is null, else null (dropped when the errors are compacted)."""
    return F.when(value.isNull(), _error(path, REQUIRED))


def rule_error(path: str | Column, failed: Column, rule: str) -> Column:
    """One error named ``rule`` when ``failed`` holds."""
    return F.when(failed, _error(path, rule))


class ErrorArray:
    """Marks a column that already holds an array of errors."""

    def __init__(self, column: Column):
        self.column = column


def element_errors(array_col: Column, prefix: str | Column,
                   check: "callable[[Column, Column], list[Column]]") -> ErrorArray:
    """Errors of every element of an array, with paths ``prefix[i].field`` (0-based ``i``).

    ``check(element, path_prefix)`` returns error columns for one element; ``path_prefix`` is the text
    ``prefix[i].`` as a column, so checks can recurse into nested arrays.
    """
    def per_element(x: Column, i: Column) -> Column:
        head = F.lit(prefix) if isinstance(prefix, str) else prefix
        base = F.concat(head, F.lit("["), i.cast("string"), F.lit("]."))
        parts = check(x, base)
        singles = [p for p in parts if not isinstance(p, ErrorArray)]
        nested = [p.column for p in parts if isinstance(p, ErrorArray)]
        pieces = []
        if singles:
            pieces.append(F.array_compact(F.array(*singles)).cast(ERROR_DDL))
        pieces.extend(F.coalesce(n, F.array().cast(ERROR_DDL)) for n in nested)
        if not pieces:
            return F.array().cast(ERROR_DDL)
        return pieces[0] if len(pieces) == 1 else F.concat(*pieces)

    return ErrorArray(F.flatten(F.coalesce(F.transform(array_col, per_element),
                                           F.array().cast(f"array<{ERROR_DDL}>"))))


def required_fields(record: Column, fields: Sequence[str], base: Column | None = None) -> list[Column]:
    """A ``required`` error for each named field of a struct that is null."""
    out = []
    for name in fields:
        path = F.lit(name) if base is None else F.concat(base, F.lit(name))
        out.append(required(path, record.getField(name)))
    return out


def errors_column(*parts) -> Column:
    """Merge error structs and :class:`ErrorArray` parts into one path-sorted ``errors`` column."""
    singles = [p for p in parts if not isinstance(p, ErrorArray)]
    arrays = [p.column for p in parts if isinstance(p, ErrorArray)]
    pieces = []
    if singles:
        pieces.append(F.array_compact(F.array(*singles)).cast(ERROR_DDL))
    pieces.extend(F.coalesce(a, F.array().cast(ERROR_DDL)) for a in arrays)
    if not pieces:
        return F.array().cast(ERROR_DDL)
    merged = pieces[0] if len(pieces) == 1 else F.concat(*pieces)
    return F.array_sort(merged)


def split_valid(df: DataFrame, errors: str = "errors") -> tuple[DataFrame, DataFrame]:
    """Split on the errors column: rows without errors, and the rejects."""
    ok = F.size(F.col(errors)) == 0
    return df.where(ok), df.where(~ok)
