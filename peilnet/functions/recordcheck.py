"""One SQL expression for each record of the catalogue that finds every error of a JSON document.

A document is held as a variant, which tells an absent field from a null one. Fields are read under their camelCase
name, else under their snake_case name; unknown fields do not matter. The rules are ``missing``, ``null`` and ``type``.
All plain fields of a record go through one test, so the expression grows with the catalogue and not with its rules.
It is put together as text, which Spark parses in one go.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column
from pyspark.sql import functions as F

from peilnet.functions.jsondoc import camel
from peilnet.operators.validation import ERROR_DDL
from peilnet.records import RECORDS, Field, document_records, fields

_NONE = f"CAST(array() AS {ERROR_DDL})"


def _error(path: str, rule: str) -> str:
    return f"named_struct('path', {path}, 'rule', '{rule}')"


def _value(record: str, name: str) -> str:
    """The field's value as a variant, NULL if it is absent. The camelCase name wins, even with a null."""
    names = dict.fromkeys([camel(name), name])
    return "coalesce(" + ", ".join(f"try_variant_get({record}, '$.{x}', 'variant')" for x in names) + ")"


def _fits(value: str, wanted: str) -> str:
    """Whether a value that is present is of a plain type. Numbers may be held as text, whole ones also as fractions."""
    kind, text = f"schema_of_variant({value})", f"try_variant_get({value}, '$', 'string')"
    whole = f"try_cast({text} AS DECIMAL(38, 10))"
    return (f"coalesce(CASE WHEN {kind} = 'STRING' AND {wanted} IN ('string', 'text') THEN true WHEN {wanted} = 'string' "
            rf"OR {kind} NOT RLIKE '^(STRING|BIGINT|DOUBLE|FLOAT|DECIMAL.*)$' THEN false WHEN {wanted} = 'text' THEN true "
            f"WHEN {wanted} = 'long' THEN {whole} = floor({whole}) ELSE NOT isnan(try_cast({text} AS DOUBLE)) END, false)")


def _absence(value: str, path: str, mark: str) -> str:
    """Branches for an absent or null value: its error, or NULL where the field's mark allows it."""
    return (f"WHEN {value} IS NULL THEN if({mark} IN ('?', '='), NULL, {_error(path, 'missing')}) "
            f"WHEN is_variant_null({value}) THEN if({mark} IN ('?', '~'), NULL, {_error(path, 'null')})")


def _plain_errors(record: str, plain: list[Field], base: str, depth: int) -> str:
    listed = ", ".join(f"named_struct('name', '{f.name}', 'type', '{f.type}', 'mark', '{f.mark}', 'value', {_value(record, f.name)})"
                       for f in plain)
    field = f"f{depth}"
    value, path = f"{field}.value", f"concat({base}, {field}.name)"
    return (f"array_compact(transform(array({listed}), {field} -> CASE {_absence(value, path, f'{field}.mark')} "
            f"WHEN NOT {_fits(value, f'{field}.type')} THEN {_error(path, 'type')} END))")


def _nested_errors(record: str, field: Field, base: str, depth: int) -> str:
    """Errors of a field that holds another record, or a list."""
    value, path = _value(record, field.name), f"concat({base}, '{field.name}')"
    if field.many:
        item, at = f"x{depth}", f"i{depth}"
        place = f"concat({path}, '[', {at}, ']')"
        inner = (_record_errors(item, field.type, place, depth + 1) if field.type in RECORDS else
                 f"if({_fits(item, repr(field.type))}, {_NONE}, array({_error(place, 'type')}))")
        items = f"try_variant_get({value}, '$', 'array<variant>')"
        inner = f"coalesce(flatten(transform({items}, ({item}, {at}) -> {inner})), array({_error(path, 'type')}))"
    else:
        inner = _record_errors(value, field.type, path, depth + 1)
    absent = f"CASE {_absence(value, path, repr(field.mark))} END"
    return f"if({value} IS NULL OR is_variant_null({value}), array_compact(array({absent})), {inner})"


def _record_errors(value: str, record: str, path: str | None = None, depth: int = 0) -> str:
    """Every error of a variant against a record, at every depth; plain fields come first."""
    base = "''" if path is None else f"concat({path}, '.')"
    known = fields(record)
    plain = [f for f in known if not f.many and f.type not in RECORDS]
    parts = [_plain_errors(value, plain, base, depth)] if plain else []
    parts += [_nested_errors(value, f, base, depth) for f in known if f not in plain]
    wrong = f"array({_error(path or repr('document'), 'type')})"
    return f"if(try_variant_get({value}, '$', 'map<string,variant>') IS NULL, {wrong}, concat({', '.join(parts)}))"


@functools.cache
def _document_errors(document: str, registration_type: str) -> str:
    branches = " ".join(f"WHEN '{kind}' THEN {_record_errors(document, record)}" for kind, record in document_records().items())
    return f"CASE {registration_type} {branches} ELSE array({_error(repr('registration_type'), 'enum')}) END"


def document_errors(document: str, registration_type: str) -> Column:
    """Every error (path, rule) of a document against the record of its type.

    Both are names of columns; ``document`` is a variant, null if the text was no JSON.
    """
    return F.expr(_document_errors(document, registration_type)).cast(ERROR_DDL)
