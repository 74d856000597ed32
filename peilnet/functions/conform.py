"""Conforming free-form JSON documents to a typed record, at every depth.

Each field is read from its camelCase key, else from its snake_case key (camelCase wins when both are
present, even when null); unknown keys are dropped; values are coerced to the field type; defaults fill
absent keys only. Whole numbers held as floats or text become integers, anything else that does not fit
becomes null and is reported by :func:`type_errors`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BooleanType, DataType, DoubleType, FloatType, IntegerType, LongType,
                               ShortType, StringType, StructType)

from peilnet.functions.jsondoc import camel
from peilnet.operators.validation import ERROR_DDL

_INTEGRAL = (LongType, IntegerType, ShortType)


def _pick(v: Column, name: str) -> Column:
    """The variant under the camelCase key if present, else under the snake_case key; SQL null when absent."""
    camel_value = F.try_variant_get(v, f"$.{camel(name)}", "variant")
    if camel(name) == name:
        return camel_value
    return F.when(camel_value.isNotNull(), camel_value).otherwise(F.try_variant_get(v, f"$.{name}", "variant"))


def _atomic(v: Column, dtype: DataType) -> Column:
    if isinstance(dtype, _INTEGRAL):
        exact = F.try_variant_get(v, "$", "decimal(38,10)")
        return F.when(exact == F.floor(exact), exact.try_cast(dtype))
    if isinstance(dtype, (DoubleType, FloatType)):
        return F.try_variant_get(v, "$", dtype.simpleString())
    if isinstance(dtype, BooleanType):
        return F.try_variant_get(v, "$", "boolean")
    if isinstance(dtype, StringType):
        return F.try_variant_get(v, "$", "string")
    return F.try_variant_get(v, "$", dtype.simpleString())


def _conform(v: Column, dtype: DataType, defaults: dict, path: str) -> Column:
    absent = v.isNull() | F.is_variant_null(v)
    if isinstance(dtype, StructType):
        fields = []
        for f in dtype.fields:
            child = f"{path}.{f.name}" if path else f.name
            picked = _pick(v, f.name)
            value = _conform(picked, f.dataType, defaults, child)
            if child in defaults:
                value = F.when(picked.isNull(), F.lit(defaults[child]).cast(f.dataType)).otherwise(value)
            fields.append(value.alias(f.name))
        return F.when(~absent, F.struct(*fields))
    if isinstance(dtype, ArrayType):
        items = F.try_variant_get(v, "$", "array<variant>")
        return F.when(~absent, F.transform(items, lambda x: _conform(x, dtype.elementType, defaults, f"{path}[]"))
                      ).cast(dtype)
    return F.when(~absent, _atomic(v, dtype))


def conform(doc: Column | str, dtype: StructType, defaults: dict[str, object] | None = None) -> Column:
    """A JSON text column conformed to ``dtype`` (snake_case names). ``defaults`` maps dotted field paths
    (``[]`` for array elements, e.g. ``monitoring_tubes[].variable_diameter``) to values for absent keys."""
    doc = F.col(doc) if isinstance(doc, str) else doc
    return _conform(F.try_parse_json(doc), dtype, defaults or {}, "")


def _errors(v: Column, dtype: DataType, path: Column) -> Column:
    present = v.isNotNull() & ~F.is_variant_null(v)
    empty = F.array().cast(ERROR_DDL)
    if isinstance(dtype, StructType):
        obj = F.try_variant_get(v, "$", "map<string,variant>")
        wrong = F.array(F.struct(path.alias("path"), F.lit("type").alias("rule"))).cast(ERROR_DDL)
        parts = [_errors(_pick(v, f.name), f.dataType, F.concat(path, F.lit("."), F.lit(f.name)))
                 for f in dtype.fields]
        return F.when(~present, empty).when(obj.isNull(), wrong).otherwise(F.flatten(F.array(*parts)))
    if isinstance(dtype, ArrayType):
        items = F.try_variant_get(v, "$", "array<variant>")
        wrong = F.array(F.struct(path.alias("path"), F.lit("type").alias("rule"))).cast(ERROR_DDL)
        nested = F.flatten(F.transform(items, lambda x, i: _errors(
            x, dtype.elementType, F.concat(path, F.lit("["), i.cast("string"), F.lit("]")))))
        return F.when(~present, empty).when(items.isNull(), wrong).otherwise(nested)
    bad = F.array(F.struct(path.alias("path"), F.lit("type").alias("rule"))).cast(ERROR_DDL)
    return F.when(present & _atomic(v, dtype).isNull(), bad).otherwise(empty)


def type_errors(doc: Column | str, dtype: StructType) -> Column:
    """``(path, "type")`` for every present value that does not fit its field type, at every depth."""
    doc = F.col(doc) if isinstance(doc, str) else doc
    v = F.try_parse_json(doc)
    parts = [_errors(_pick(v, f.name), f.dataType, F.lit(f.name)) for f in dtype.fields]
    return F.array_sort(F.flatten(F.array(*parts)))
