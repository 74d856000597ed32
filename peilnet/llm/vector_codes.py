"""Compresses vectors to one small code for each of their parts, by Lloyd's rounds in whole numbers.

Every part position has a codebook. A round assigns each part to the nearest entry and then moves each entry to the
mean of its parts. A part keeps its entry and the exact distance to it between rounds. If that entry has not moved,
no other entry that stayed can have come nearer, so the part is compared with the moved entries alone; only parts
whose own entry moved are compared with the whole codebook. Sums are of integers, so results do not depend on how
the rows are dealt to tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peilnet.llm.storage import small_batches, stored

PARTS, ENTRIES, ROUNDS, SCALE = 16, 64, 2, 256
#: Larger components would not leave room for exact sums of squares in 64 bits.
LARGEST = 1 << 16
BATCH = 4096


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each part the first of the nearest entries, and the exact squared distance to it."""
    found, distance = np.zeros(len(parts), np.int64), np.full(len(parts), np.iinfo(np.int64).max)
    for number, entry in enumerate(entries):
        apart = ((parts - entry) ** 2).sum(axis=1)
        nearer = apart < distance
        found[nearer], distance[nearer] = number, apart[nearer]
    return found, distance


def reassign(parts: np.ndarray, entries: np.ndarray, moved: np.ndarray, found: np.ndarray, distance: np.ndarray
             ) -> tuple[np.ndarray, np.ndarray]:
    """The same as ``nearest``, from what was nearest before the ``moved`` entries moved."""
    found, distance = found.copy(), distance.copy()
    lost = moved[found]
    found[lost], distance[lost] = nearest(parts[lost], entries)
    kept = np.flatnonzero(~lost)
    for number in np.flatnonzero(moved):
        apart = ((parts[kept] - entries[number]) ** 2).sum(axis=1)
        # Of equally near entries the one with the lower number counts.
        nearer = (apart < distance[kept]) | (apart == distance[kept]) & (number < found[kept])
        found[kept[nearer]], distance[kept[nearer]] = number, apart[nearer]
    return found, distance


def _matrix(column: pa.Array, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


def _binary(values: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in values], pa.binary())


def whole_numbers(vectors: DataFrame, n_parts: int, id_column: str, vector_column: str, label_column: str) -> DataFrame:
    """vec_id, label and the vector as integers, ending in zeros up to a multiple of ``n_parts``.

    Vectors that are null or have unusable components are left out.
    """
    vector = F.col(vector_column)
    usable = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) <= LARGEST))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE).cast("int"))
    padding = F.array_repeat(F.lit(0), F.pmod(-F.size(vector), F.lit(n_parts)))
    return vectors.where(usable & (F.size(vector) > 0)).select(
        F.col(id_column).alias("vec_id"), F.col(label_column).alias("label"), F.concat(whole, padding).alias("whole"))


def first_codebooks(rows: DataFrame, n_parts: int, n_entries: int) -> np.ndarray:
    """The parts of the vectors with the least ids as entries; of vectors with one id, the least counts."""
    ids = rows.select("vec_id").distinct().orderBy(F.col("vec_id").asc_nulls_last()).limit(n_entries)
    first = rows.join(F.broadcast(ids.withColumnRenamed("vec_id", "id")), F.col("vec_id").eqNullSafe(F.col("id"))).groupBy(
        "vec_id").agg(F.min("whole").alias("whole")).orderBy(F.col("vec_id").asc_nulls_last()).collect()
    same = [row["whole"] for row in first if len(row["whole"]) == len(first[0]["whole"])]
    return np.array(same, np.int64).reshape(len(same), n_parts, -1 if same else 1).transpose(1, 0, 2)


def assign(rows: DataFrame, codebooks: np.ndarray, moved: np.ndarray | None = None) -> DataFrame:
    """``rows`` with the entry and the distance of every part (binary) and their sum ``error``, stored.

    Rows that have been assigned before need only know which entries have ``moved`` since.
    """
    shared = rows.sparkSession.sparkContext.broadcast((codebooks, moved))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books, changed = shared.value
        for batch in small_batches(batches, BATCH):
            if not batch.num_rows:
                continue
            parts = batch.column("whole").flatten().to_numpy().astype(np.int64).reshape(batch.num_rows, len(books), -1)
            if changed is None:
                found = [nearest(parts[:, i], book) for i, book in enumerate(books)]
            else:
                entry, distance = _matrix(batch.column("entry"), "u1").astype(np.int64), _matrix(batch.column("distance"), "<i8")
                found = [reassign(parts[:, i], book, changed[i], entry[:, i], distance[:, i]) for i, book in enumerate(books)]
            entry, distance = (np.stack(x, axis=1) for x in zip(*found))
            yield pa.record_batch([batch.column("vec_id"), batch.column("label"), batch.column("whole"),
                                   _binary(entry.astype("u1")), _binary(distance), pa.array(distance.sum(axis=1))],
                                  names=["vec_id", "label", "whole", "entry", "distance", "error"])

    kinds = {field.name: field.dataType.simpleString() for field in rows.schema}
    return stored(rows.mapInArrow(run, f"vec_id {kinds['vec_id']}, label {kinds['label']}, whole array<int>, entry binary, "
                                       "distance binary, error long"), "assigned")


def means(rows: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Each entry moved to the mean of its parts, rounded down; entries without parts stay.

    Tasks add up their rows, so a row for each entry and task is all that moves.
    """
    n_parts, n_entries, width = codebooks.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((n_parts * n_entries, width), np.int64)
        count = np.zeros(n_parts * n_entries, np.int64)
        for batch in small_batches(batches, BATCH):
            if batch.num_rows:
                slot = (_matrix(batch.column("entry"), "u1") + np.arange(n_parts) * n_entries).ravel()
                np.add.at(total, slot, batch.column("whole").flatten().to_numpy().reshape(-1, width))
                count += np.bincount(slot, minlength=len(count))
        used = np.flatnonzero(count)
        yield pa.record_batch([pa.array(used), pa.array(count[used]), pa.array(total[used].tolist(), pa.list_(pa.int64()))],
                              names=["slot", "n", "total"])

    sums = [F.sum(F.col("total")[i].cast("decimal(38,0)")).alias(str(i)) for i in range(width)]
    moved = codebooks.copy().reshape(-1, width)
    for row in rows.select("whole", "entry").mapInArrow(run, "slot long, n long, total array<long>").groupBy("slot").agg(
            F.sum("n").alias("n"), *sums).collect():
        moved[row["slot"]] = [int(row[str(i)]) // row["n"] for i in range(width)]
    return moved.reshape(codebooks.shape)


def compress(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label",
             n_parts: int = PARTS, n_entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """One row per usable vector (vec_id, label, code, error), and the codebooks (parts, entries, width).

    ``code`` holds the entry of each part as two hexadecimal digits, ``error`` the squared distance between the
    vector, in steps of 1/256, and what its code stands for. At most 256 entries fit a code. Left out are vectors
    that are null or empty, have null, non-finite or huge components (beyond 65,536), or differ in length from the
    vector with the least id. Repeated rows all count and all stay. Ids may be null. Other columns are not read. An
    empty table gives no rows and empty codebooks.
    """
    rows = whole_numbers(vectors, n_parts, id_column, vector_column, label_column)
    codebooks = first_codebooks(rows, n_parts, n_entries)
    rows = assign(rows.where(F.size("whole") == n_parts * codebooks.shape[2]), codebooks)
    for _ in range(rounds):
        before, codebooks = codebooks, means(rows, codebooks)
        rows = assign(rows, codebooks, (codebooks != before).any(axis=2))
    return rows.select("vec_id", "label", F.lower(F.hex("entry")).alias("code"), "error"), codebooks


def with_label_errors(codes: DataFrame) -> DataFrame:
    """``codes`` with ``label_error``, the error summed over all rows of the same label (null is a label too).

    Labels with over a thousandth of all rows, so fewer than a thousand, reach the rows by broadcast; only rows of
    other labels are shuffled.
    """
    totals = stored(codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"), F.count("*").alias("n")),
                    "label-errors")
    limit = (totals.agg(F.sum("n")).first()[0] or 0) / 1000
    same = F.col("label").eqNullSafe(F.col("of"))
    common, rare = (F.broadcast(totals.where(F.col("n") > limit)), totals.where(F.col("n") <= limit))
    return codes.join(common, same).unionByName(codes.join(common, same, "left_anti").join(rare, same)).drop("of", "n")
