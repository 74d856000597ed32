"""JSON documents: camelCase wire form, null-preserving serialisation, stable keys and generated ids."""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructField, StructType

KEEP_NULLS = {"ignoreNullFields": "false"}


def camel(name: str) -> str:
    """snake_case to camelCase: the first word as is, later words capitalised."""
    head, *rest = name.split("_")
    return head + "".join(w.capitalize() for w in rest)


def camel_type(dtype: DataType) -> DataType:
    """The same type with every struct field renamed to camelCase, at every depth."""
    if isinstance(dtype, StructType):
        return StructType([StructField(camel(f.name), camel_type(f.dataType), f.nullable) for f in dtype.fields])
    if isinstance(dtype, ArrayType):
        return ArrayType(camel_type(dtype.elementType), dtype.containsNull)
    if isinstance(dtype, MapType):
        return MapType(dtype.keyType, camel_type(dtype.valueType), dtype.valueContainsNull)
    return dtype


def wire_json(record: Column, dtype: DataType) -> Column:
    """JSON text of a snake_case record in camelCase, with null fields written out."""
    return F.to_json(record.cast(camel_type(dtype)), KEEP_NULLS)


def stable_key(*parts: Column) -> Column:
    """A 32-hex-digit key from business key and content parts: the same input always gives the same key."""
    return F.substring(F.sha2(F.to_json(F.struct(*parts), KEEP_NULLS), 256), 1, 32)


def stable_uuid(seed: Column, role: str) -> Column:
    """A lowercase UUID-formatted id derived from ``seed`` and a role, identical on every run and retry."""
    h = F.md5(F.concat_ws("\x1f", seed, F.lit(role)))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def json_text(doc: Column | str, *path: str) -> Column:
    """The value at a JSON path as text (objects and arrays as JSON text); absent gives null."""
    doc = F.col(doc) if isinstance(doc, str) else doc
    return F.get_json_object(doc, "$" + "".join(f".{p}" for p in path))


def either_key(doc: Column | str, snake_name: str) -> Column:
    """A top-level document field read from its camelCase key, else from its snake_case key.

    When both keys are present the camelCase one wins, even if its value is null.
    """
    doc = F.col(doc) if isinstance(doc, str) else doc
    camel_name = camel(snake_name)
    if camel_name == snake_name:
        return json_text(doc, snake_name)
    return F.when(has_key(doc, camel_name), json_text(doc, camel_name)).otherwise(json_text(doc, snake_name))


def has_key(doc: Column | str, key: str) -> Column:
    """Whether a top-level key is present in a JSON object, even when its value is null."""
    doc = F.col(doc) if isinstance(doc, str) else doc
    return F.array_contains(F.json_object_keys(doc), F.lit(key))


OBJECT_DDL = "map<string,variant>"
_REMOVE = object()


def to_variant(value) -> Column:
    """A Python value or a column as a variant, for placing into a document."""
    if isinstance(value, Column):
        return value.cast("variant")
    return F.parse_json(F.lit(json.dumps(value)))


def _path_tree(sets: dict[str, object], removes: list[str]) -> dict:
    tree: dict = {}
    for path, value in list(sets.items()) + [(p, _REMOVE) for p in removes]:
        node = tree
        *parents, leaf = path.split(".")
        for part in parents:
            node = node.setdefault(part, {})
            if not isinstance(node, dict):
                raise ValueError(f"path {path} passes through a value that is also set")
        node[leaf] = value
    return tree


def _patch_map(doc: Column, tree: dict) -> Column:
    touched = list(tree)
    kept = F.map_filter(doc, lambda k, v: ~k.isin(touched))
    keys, values = [], []
    for key, node in tree.items():
        if node is _REMOVE:
            continue
        if isinstance(node, dict):
            child = F.coalesce(F.try_variant_get(F.try_element_at(doc, F.lit(key)), "$", OBJECT_DDL),
                               F.create_map().cast(OBJECT_DDL))
            value = F.parse_json(F.to_json(_patch_map(child, node)))
        else:
            value = to_variant(node)
        keys.append(F.lit(key))
        values.append(value)
    if not keys:
        return kept
    return F.map_concat(kept, F.map_from_arrays(F.array(*keys), F.array(*values)))


def patch_document(doc: Column | str, sets: dict[str, object] | None = None,
                   removes: list[str] | None = None) -> Column:
    """Set or remove keys of a JSON object held as text, keeping every other key and null.

    Paths are dotted (``a.b.c``); a set creates missing parents. Values are Python values or columns.
    Text that is not a JSON object gives null.
    """
    doc = F.col(doc) if isinstance(doc, str) else doc
    tree = _path_tree(sets or {}, removes or [])
    if not tree:
        return doc
    return F.to_json(_patch_map(F.from_json(doc, OBJECT_DDL), tree))
