"""Joins documents that share most of their word sequences, and names the groups they form.

Texts with equal sets of shingles (five consecutive words) are one node. Nodes meet where a band of their
MinHash signatures agrees. Each meeting pair is then compared a few hash values at a time and dropped once the
posterior probability that its Jaccard similarity reaches the threshold falls below a tolerance. What survives
ties nodes into small neighbourhoods, in which the similarity of the pairs still standing is computed exactly.

Meetings and neighbourhoods of any size are cut into tiles of two blocks of nodes, so no task holds a whole
group; a tile returns at most one row per node, never its pairs.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peilnet.llm.quality_rules import Texts, chunks, span_hashes
from peilnet.llm.storage import stored

SHINGLE = 5
THRESHOLD = 0.8
#: A pair of similarity 0.8 fails to meet in any of 32 bands of 4 values with a chance of 5 in 100 million.
BANDS, ROWS = 32, 4
HASHES = BANDS * ROWS
#: Pairs are dropped when the chance that they reach the threshold is below this; looked at after each step.
TOLERANCE, STEP = 1e-6, 16
SKETCH = 64
BLOCK = 256
FILTER_BITS = 1 << 25

# Letters a-z, digits and everything beyond ASCII make words; A-Z count as a-z.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32
                   for b in range(256))
_random = np.random.default_rng(20)
FACTORS = _random.integers(0, 1 << 32, HASHES, dtype=np.uint32) | np.uint32(1)
TERMS = _random.integers(0, 1 << 32, HASHES, dtype=np.uint32)


def shingle_sets(texts: list[bytes]) -> list[np.ndarray]:
    """Each text's distinct shingles as ascending 64-bit hashes; fewer than five words are one shingle."""
    found = Texts([text.translate(WORD_BYTES) for text in texts])
    ends = np.cumsum(found.n_words)
    count = np.where(found.n_words > 0, np.maximum(found.n_words - SHINGLE + 1, 1), 0)
    last = np.cumsum(count)
    first = np.arange(count.sum()) - np.repeat(last - count, count) + np.repeat(ends - found.n_words, count)
    hashes = span_hashes(found.word_hashes, first, np.minimum(first + SHINGLE, np.repeat(ends, count)))
    return [np.unique(hashes[b - n:b]) for b, n in zip(last, count)]


def signature(shingles: np.ndarray) -> np.ndarray:
    """The low halves of the least values that each hash function takes on the shingles."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(HASHES, np.iinfo(np.uint32).max, np.uint32)
    for at in range(0, len(low), 4096):
        least = np.minimum(least, (low[at:at + 4096, None] * FACTORS + TERMS).min(axis=0))
    return (least ^ (least >> np.uint32(16))).astype("<u2")


@functools.cache
def least_matches(compared: int, threshold: float) -> int:
    """The fewest matches among so many hash values with which a pair may still reach the threshold.

    With a uniform prior the posterior is a beta distribution, whose upper tail is a binomial sum.
    """
    chance = 0.0
    for matches in range(compared + 1):
        chance += comb(compared + 1, matches) * threshold ** matches * (1 - threshold) ** (compared + 1 - matches)
        if chance >= TOLERANCE:
            return matches
    return compared


def surviving(values: np.ndarray, one: np.ndarray, other: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of rows of ``values`` that no step drops, comparing ever more hash values of fewer pairs."""
    matches = np.zeros(len(one), np.int64)
    for at in range(0, values.shape[1], STEP):
        if not len(one):
            break
        part = np.ascontiguousarray(values[:, at:at + STEP])
        matches += (part[one] == part[other]).sum(axis=1)
        held = matches >= least_matches(at + STEP, threshold)
        one, other, matches = one[held], other[held], matches[held]
    return one, other


def linked(size: int, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """For each of ``size`` rows the first row that it is tied to through any chain of pairs."""
    label = np.arange(size)
    while True:
        before = label.copy()
        np.minimum.at(label, one, label[other])
        np.minimum.at(label, other, label[one])
        label = label[label]
        if (label == before).all():
            return label


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The rows of sorted batches again, cut so that no group of equal keys is parted."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column(key).to_numpy()
        if not len(keys):
            continue
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut or held and held[-1].column(key)[-1].as_py() != keys[-1]:
            ready = [*held, batch.slice(0, cut)]
            yield pa.Table.from_batches(ready)
            held, batch = [], batch.slice(cut)
        held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def _slot(*keys: str | Column) -> Column:
    """A number from 1 to ``FILTER_BITS`` for the keys of a document."""
    return F.pmod(F.xxhash64(*keys), F.lit(FILTER_BITS)) + 1


def possibly_in(docs: DataFrame, chosen: DataFrame, doc_id: Column, text_key: Column, inside: bool = True) -> DataFrame:
    """The rows of ``docs`` whose keys may be among those of ``chosen`` (or, not ``inside``, surely are not).

    A bitmap of fixed size, 4 MB at most, is broadcast, so most other texts never move. It lets more of them
    through the more keys are chosen, which costs time but no result.
    """
    slot = _slot("doc_id", "text_key")
    maps = chosen.groupBy(F.bitmap_bucket_number(slot).alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("_bits"))
    at = F.bitmap_bit_position(_slot(doc_id, text_key))
    byte = F.conv(F.hex(F.substring(F.col("_bits"), (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = F.getbit(byte, (at % 8).cast("int")) == 1
    same = F.bitmap_bucket_number(_slot(doc_id, text_key)) == F.col("_bucket")
    return docs.join(F.broadcast(maps), same & found, "left_semi" if inside else "left_anti")


def _document() -> Column:
    """What documents are ordered by: those without an id come last."""
    return F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")


def fingerprints(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Per row: doc_id, text_key, node (equal for equal shingle sets) and signature (null without words)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, signatures = [], []
            for texts in chunks(batch.column("text").cast(pa.binary()).to_pylist()):
                for shingles in shingle_sets(texts):
                    nodes.append(int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(),
                                                "little", signed=True) if len(shingles) else None)
                    signatures.append(signature(shingles).tobytes() if len(shingles) else None)
            yield pa.record_batch([batch.column("doc_id"), batch.column("text_key"), pa.array(nodes, pa.int64()),
                                   pa.array(signatures, pa.binary())], names=["doc_id", "text_key", "node", "signature"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(F.col(id_column).alias("doc_id"), F.xxhash64(F.col(text_column)).alias("text_key"),
                       F.col(text_column).alias("text")).mapInArrow(
        run, f"doc_id {kind}, text_key long, node long, signature binary")


def _tiles(rows: DataFrame, group: str, size: Column) -> DataFrame:
    """Rows with ``tile``: every two blocks of a group meet in one tile, a small group is one."""
    blocks = F.ceil(size / BLOCK)
    block = F.pmod(F.xxhash64("node", F.lit("block")), blocks)
    other = F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))
    spread = rows.select("*", block.alias("_block"), other.alias("_other"))
    return (spread.withColumn("tile", F.xxhash64(group, F.least("_block", "_other"), F.greatest("_block", "_other")))
            .drop("_block", "_other").repartition("tile").sortWithinPartitions("tile"))


def neighbours(nodes: DataFrame, threshold: float) -> DataFrame:
    """Ties (node, other) between nodes whose signatures let them reach the threshold."""
    bands = nodes.select("node", F.explode(F.transform(
        F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda band: F.xxhash64(
            band, F.substring(F.col("signature"), band * (2 * ROWS) + 1, F.lit(2 * ROWS))))).alias("band"))
    met = bands.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    sketches = nodes.select("node", F.substring("signature", 1, 2 * SKETCH).alias("sketch"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "tile"):
            tile, node = table["tile"].to_numpy(), table["node"].to_numpy()
            values = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint16).reshape(len(node), -1)
            found = [(np.zeros(0, np.int64),) * 2]
            for apart in range(1, len(node)):
                one = np.flatnonzero(tile[apart:] == tile[:-apart])
                if not len(one):
                    break
                found.append(surviving(values, one, one + apart, threshold))
            first = linked(len(node), *(np.concatenate(x) for x in zip(*found)))
            tied = np.flatnonzero(node[first] != node)
            ties = np.unique(np.stack([node[tied], node[first[tied]]]), axis=1)
            yield pa.record_batch([pa.array(x) for x in ties], names=["node", "other"])

    return _tiles(bands.join(met, "band").join(sketches, "node"), "band", F.col("size")).select("tile", "node", "sketch").mapInArrow(
        run, "node long, other long")


def components(ties: DataFrame) -> DataFrame:
    """(node, component) for every node of the ties: the least node that a chain of ties leads to.

    Each round hangs every neighbour of a node on the least of them, first the larger ones, then the smaller;
    the ties shrink to stars around the least nodes in a few rounds.
    """
    ties = stored(ties.select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other"))
                  .where("node != other").distinct(), "ties")
    before = None
    while True:
        state = ties.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before:
            return ties.select("node", F.col("other").alias("component")).unionByName(
                ties.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct())
        before = state
        both = ties.unionByName(ties.select(F.col("other").alias("node"), F.col("node").alias("other")))
        least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
        larger = both.where("other > node").join(least, "node").select(
            F.col("other").alias("node"), F.col("least").alias("other")).distinct()
        least = larger.groupBy("node").agg(F.min("other").alias("least"))
        joined = larger.join(least, "node")
        smaller = joined.select(F.col("other").alias("node"), F.col("least").alias("other")).unionByName(
            joined.select("node", F.col("least").alias("other")))
        ties = stored(smaller.where("node != other").distinct(), "ties")


def similar(sets: list[np.ndarray], one: np.ndarray, other: np.ndarray, threshold: float) -> np.ndarray:
    """Which pairs of shingle sets reach the threshold, by exact counts of common shingles."""
    sizes = np.array([len(x) for x in sets])
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    row = np.repeat(np.arange(len(sets)), sizes)
    shared = np.bincount(codes) > 1
    codes, row = (np.cumsum(shared) - 1)[codes[shared[codes]]], row[shared[codes]]
    order = np.argsort(codes, kind="stable")
    codes, row = codes[order], row[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for at in range(0, int(shared.sum()), 4096):
        part = slice(*np.searchsorted(codes, [at, at + 4096]))
        holds = np.zeros((len(sets), min(4096, int(shared.sum()) - at)), np.float32)
        holds[row[part], codes[part] - at] = 1
        common += holds @ holds.T
    both = common[one, other].astype(np.int64)
    return both >= threshold * (sizes[one] + sizes[other] - both) - 1e-9


def exact_links(texts: DataFrame, threshold: float) -> DataFrame:
    """Ties (node, other) of exactly verified pairs, and ``links``: documents newly linked to the node.

    ``texts`` has node, component, size, copies, signature and text. Pairs within one block meet in several
    tiles; only the block's own tile counts them.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "tile"):
            tile = table["tile"].to_numpy()
            cuts = [0, *(np.flatnonzero(tile[1:] != tile[:-1]) + 1).tolist(), len(tile)]
            rows = []
            for first, last in zip(cuts, cuts[1:]):
                part = table.slice(first, last - first)
                node, at = np.unique(part["node"].to_numpy(), return_index=True)
                part = part.take(pa.array(at))
                block, own = part["block"].to_numpy(), part["own"].to_numpy()
                one, other = np.triu_indices(len(node), 1)
                counted = own[one] | (block[one] != block[other])
                values = np.frombuffer(b"".join(part["signature"].to_pylist()), np.uint16).reshape(len(node), -1)
                one, other = surviving(values, one[counted], other[counted], threshold)
                if not len(one):
                    continue
                sets = [s for texts in chunks(part["text"].cast(pa.binary()).to_pylist()) for s in shingle_sets(texts)]
                held = similar(sets, one, other, threshold)
                one, other = one[held], other[held]
                copies = part["copies"].to_numpy()
                links = np.bincount(one, copies[other], len(node)) + np.bincount(other, copies[one], len(node))
                label = linked(len(node), one, other)
                used = np.flatnonzero(links)
                rows.append((node[used], node[label[used]], links[used].astype(np.int64)))
            if rows:
                yield pa.record_batch([pa.array(np.concatenate(x)) for x in zip(*rows)],
                                      names=["node", "other", "links"])

    blocks = F.ceil(F.col("size") / BLOCK)
    block = F.pmod(F.xxhash64("node", F.lit("block")), blocks)
    spread = texts.select("*", block.alias("block"),
                          F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("with"))
    tiled = spread.select(
        F.xxhash64("component", F.least("block", "with"), F.greatest("block", "with")).alias("tile"), "node", "block",
        (F.col("block") == F.col("with")).alias("own"), "copies", "signature", "text")
    return tiled.repartition("tile").sortWithinPartitions("tile").mapInArrow(run, "node long, other long, links long")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    threshold: float = THRESHOLD) -> DataFrame:
    """One row per document: doc_id, text_key, class_id, n_links and ``first`` (whether it stands for its class).

    Documents are linked if the Jaccard similarity of their shingle sets is at least ``threshold``; a class is
    everything that links connect, and its id is its least doc_id. ``n_links`` counts the other documents that
    a document is linked to, copies included. Texts without words are linked to nothing and each is a class
    of its own. Repeated rows count as copies. Other columns are not read.
    """
    prints = stored(fingerprints(docs, id_column, text_column), "fingerprints")
    nodes = stored(prints.where("node is not null").groupBy("node").agg(
        F.min(_document()).alias("source"), F.count("*").alias("copies"),
        F.first("signature").alias("signature")), "nodes")
    near = components(neighbours(nodes, threshold))
    sizes = near.groupBy("component").agg(F.count("*").alias("size"))
    chosen = stored(nodes.join(near, "node").join(sizes, "component").select(
        "source.doc_id", "source.text_key", "node", "component", "size", "copies", "signature"), "neighbourhoods")
    texts = docs.select(F.col(id_column).alias("doc_id"), F.xxhash64(F.col(text_column)).alias("text_key"),
                        F.col(text_column).alias("text"))
    same = texts["doc_id"].eqNullSafe(chosen["doc_id"]) & (texts["text_key"] == chosen["text_key"])
    texts = possibly_in(texts, chosen, texts["doc_id"], texts["text_key"]).join(chosen, same).select(
        "node", "component", "size", "copies", "signature", "text")
    links = stored(exact_links(texts, threshold), "links")
    classes = nodes.select("node", "source", "copies").join(
        components(links.select("node", "other")), "node", "left").join(
        links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left").select(
        "node", "source", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "node").alias("component"))
    heads = classes.groupBy("component").agg(F.min("source").alias("head"))
    named = stored(classes.join(heads, "component").select("node", "n_links", "head"), "classes")
    alone = _document()
    return prints.select("doc_id", "text_key", "node").where("node is not null").join(named, "node").drop("node").unionByName(
        prints.where("node is null").select("doc_id", "text_key", F.lit(0).cast("long").alias("n_links"), alone.alias("head"))
    ).select("doc_id", "text_key", F.col("head.doc_id").alias("class_id"), "n_links", (alone == F.col("head")).alias("first"))


def one_of_each(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                threshold: float = THRESHOLD) -> DataFrame:
    """The documents, all columns kept, without near duplicates: the one with the least id of each class stays."""
    found = stored(near_duplicates(docs, id_column, text_column, threshold).where("n_links > 0"), "duplicates")
    doc_id, text_key = docs[id_column], F.xxhash64(docs[text_column])
    alone = possibly_in(docs, found, doc_id, text_key, inside=False)
    # Repeated rows are equal in both keys; one of them stays.
    number = "row " + " ".join(docs.columns)
    order = Window.partitionBy(F.col(id_column), F.xxhash64(F.col(text_column))).orderBy(F.lit(0))
    dropped = found.where("not first").select("doc_id", "text_key").distinct()
    others = possibly_in(docs, found, doc_id, text_key).join(
        dropped, doc_id.eqNullSafe(dropped["doc_id"]) & (text_key == dropped["text_key"]), "left_anti")
    others = others.withColumn(number, F.row_number().over(order)).where(F.col(f"`{number}`") == 1)
    return alone.unionByName(others.drop(number))
