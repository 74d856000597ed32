"""Shards of near-equal bytes by a histogram sort.

Rows are ordered by a hash of their text, then by one of their id, so equal texts lie together. The byte
position of every shard's border in that order is found by counting: a histogram over the leading bits of the
keys, then ever finer ones over just the buckets that hold a border, until each border is close enough. Only
then do rows move, once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from peilnet.llm.storage import stored

BITS = 10
#: A border may miss its place by this share of a shard. Copies of one text are parted only if keeping them
#: together would miss it by more, and by more than half the largest text.
TOLERANCE = 0.005
#: Rows are numbered in parts of about so many bytes at most.
PART_BYTES = 1 << 28
OVERHEAD_BYTES = 8


@dataclass(frozen=True)
class Border:
    """Rows at or past (text key, id key) belong to later shards; keys may be 2**63, past every row."""
    text_key: int
    id_key: int = -(1 << 63)


@dataclass(frozen=True)
class Bucket:
    """A range of keys that agree in their leading bits; ``level`` counts the digits, first of the text key."""
    level: int
    text_digits: int
    id_digits: int = 0


DIGITS = -(-64 // BITS)


def _shift(level: int) -> int:
    return max(0, 64 - BITS * level)


def _bucket_edge(bucket: Bucket, after: bool) -> Border:
    if bucket.level <= DIGITS:
        return Border((bucket.text_digits + after) << _shift(bucket.level))
    edge = (bucket.id_digits + after) << _shift(bucket.level - DIGITS)
    return Border(bucket.text_digits, edge) if edge < 1 << 63 else Border(bucket.text_digits + 1)


def _digits(level: int) -> tuple[Column, Column]:
    """The leading digits of both keys at a level."""
    return (F.shiftright("text_key", _shift(min(level, DIGITS))),
            F.shiftright("id_key", _shift(level - DIGITS)) if level > DIGITS else F.lit(0).cast("long"))


def find_borders(keys: DataFrame, shards: int) -> list[Border]:
    """Borders between shards for rows of (text_key, id_key, size), by repeated exact byte counts.

    The driver holds at most ``2**BITS`` counts per border.
    """
    total, largest = keys.agg(F.coalesce(F.sum("size"), F.lit(0)), F.coalesce(F.max("size"), F.lit(0))).first()
    allowed = TOLERANCE * total / shards
    borders: dict[int, Border] = {}
    open_buckets: dict[Bucket, tuple[int, list[int]]] = {Bucket(0, 0): (0, list(range(1, shards)))}
    for level in range(1, 2 * DIGITS + 1):
        if not open_buckets:
            break
        counted = keys
        if level > 1:
            held = F.lit(False)
            text, ident = _digits(level - 1)
            for bucket in open_buckets:
                held |= (text == bucket.text_digits) & (ident == bucket.id_digits)
            counted = keys.where(held)
        text, ident = _digits(level)
        rows = counted.groupBy(text.alias("text"), ident.alias("ident")).agg(
            F.sum("size").alias("size"), F.count("*").alias("rows"),
            (F.min("text_key") == F.max("text_key")).alias("copies")).collect()
        children: dict[Bucket, list] = {bucket: [] for bucket in open_buckets}
        for row in rows:
            parent = Bucket(level - 1, 0) if level == 1 else Bucket(
                level - 1, row["text"] >> (_shift(min(level - 1, DIGITS)) - _shift(min(level, DIGITS))),
                row["ident"] >> (_shift(level - 1 - DIGITS) - _shift(level - DIGITS)) if level - 1 > DIGITS else 0)
            children[parent].append((row["text"], row["ident"], row["size"], row["rows"], row["copies"]))
        narrower: dict[Bucket, tuple[int, list[int]]] = {}
        for parent, (below, wanted) in open_buckets.items():
            for text_digits, id_digits, size, count, copies in sorted(children[parent]):
                bucket = Bucket(level, text_digits, id_digits)
                inside = [n for n in wanted if below < n * total / shards <= below + size]
                for number in inside:
                    before, after = number * total / shards - below, below + size - number * total / shards
                    whole = copies and level <= DIGITS and min(before, after) <= largest / 2
                    if min(before, after) <= allowed or whole or count == 1 or level == 2 * DIGITS:
                        borders[number] = _bucket_edge(bucket, after < before)
                    else:
                        narrower.setdefault(bucket, (below, []))[1].append(number)
                below += size
        open_buckets = narrower
    return [borders.get(number, Border(1 << 63)) for number in range(1, shards)]


def shard_of(borders: list[Border]) -> Column:
    """The shard of a row with text_key and id_key: how many borders it lies at or past."""
    shard = F.lit(0)
    for border in borders:
        if border.text_key < 1 << 63:
            past = (F.col("text_key") > border.text_key) | (
                (F.col("text_key") == border.text_key) & (F.col("id_key") >= border.id_key))
            shard = shard + past.cast("int")
    return shard


def assign_shards(docs: DataFrame, shards: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: its id, text, size, text_crc32, shard (from 0) and slot (gapless from 0 within its shard).

    The size is the text's UTF-8 bytes plus 8; a null text counts as empty. Shards hold near-equal bytes and
    copies of a text stay in one shard unless they outweigh the tolerance. Equal rows each get a slot; an
    empty table gives no rows; other columns are not read. Keys are stored once and read for each count;
    numbering splits every shard into parts, so no task holds a whole shard.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(
        F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"),
        (F.octet_length(text) + OVERHEAD_BYTES).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_key"), F.xxhash64(F.col(id_column)).alias("id_key"))
    keys = stored(rows.select("size", "text_key", "id_key"), "shard-keys")
    parts = 16 + (keys.agg(F.sum("size")).first()[0] or 0) // (PART_BYTES * shards)
    shard, part = shard_of(find_borders(keys, shards)), F.pmod("id_key", F.lit(parts))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = keys.groupBy(shard.alias("shard"), part.alias("part")).agg(F.count("*").alias("rows")).select(
        "shard", "part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("offset"))
    order = Window.partitionBy("shard", "part").orderBy("text_key", "id_key", "doc_id")
    placed = rows.withColumn("shard", shard).withColumn("part", part).withColumn("place", F.row_number().over(order))
    return placed.join(F.broadcast(offsets), ["shard", "part"]).select(
        "doc_id", "text", "size", "text_crc32", "shard", (F.col("offset") + F.col("place") - 1).alias("slot"))


def write_shards(docs: DataFrame, shards: int, folder: str, id_column: str = "doc_id", text_column: str = "text") -> str:
    """Write every document into its shard: Parquet files of doc_id, text and slot below ``folder/shard=N``.

    The folder must not exist yet. ``read_shards`` reads it.
    """
    assign_shards(docs, shards, id_column, text_column).select("doc_id", "text", "slot", "shard").write.partitionBy(
        "shard").parquet(folder)
    return folder


def read_shards(spark: SparkSession, folder: str, id_type: str = "long") -> DataFrame:
    """The documents in the shards of a folder: doc_id, text, slot and shard."""
    return spark.read.schema(f"doc_id {id_type}, text string, slot long, shard int").parquet(folder)
