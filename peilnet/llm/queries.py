"""The operators applied to whole tables of a folder, with the parameters used in production."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peilnet.llm import (alignment, byte_bpe, decontamination, licenses, near_duplicates, packing, quality_ranking,
                         quality_rules, sharding, token_files, toxicity, vector_codes)
from peilnet.llm.storage import work_folder
from peilnet.sources.tables import table_path

END_OF_DOCUMENT, END_OF_PACKED = 2, 1
SHARDS = 24
#: Labelled documents are set aside for measuring by the remainder of the checksum of their id.
TOXIC_FOLDS, TOXIC_HELD_OUT = 4, 2
QUALITY_FOLDS, QUALITY_HELD_OUT = 5, 0
WORD_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token ids of all documents, written as Arrow files of equal-length sequences and read back."""
    folder = work_folder(spark, "tokens")
    files = token_files.write_token_files(table(spark, sf_dir, "documents"),
                                          tokenizer_file("word_bpe_49k.json"), folder, END_OF_DOCUMENT)
    tokens = token_files.read_token_files(files, folder)
    return tokens.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def benchmark_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents hold passages of which benchmark items, and how many of their words those cover."""
    found = decontamination.find_passages(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, span: n + span["last"] - span["first"])
    names = F.array_join(F.array_sort(F.transform("items", lambda item: item.cast("string"))), ",")
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(names, 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"), "spans")


def round_trip(docs: DataFrame) -> DataFrame:
    """Byte-level BPE ids of every text, with digests of the ids and of what they decode to."""
    decoded = byte_bpe.round_trip(docs, tokenizer_file("byte_bpe_50k.tiktoken"), WORD_PATTERN)
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"), "ids")


def byte_bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents encoded to byte-level BPE ids and decoded again, with digests of both."""
    return round_trip(table(spark, sf_dir, "documents")).drop("ids")


def held_out(folds: int, remainder: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % folds == remainder


def toxicity_model(spark: SparkSession, docs: DataFrame, sf_dir: str) -> toxicity.Model:
    """A model of the labels that are not held out."""
    return toxicity.train(docs, table(spark, sf_dir, "labels").where(~held_out(TOXIC_FOLDS, TOXIC_HELD_OUT)))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A toxicity score for every document, from a model that never saw the held-out labels."""
    docs = table(spark, sf_dir, "documents")
    return toxicity.score(docs, toxicity_model(spark, docs, sf_dir)).select(
        "doc_id", held_out(TOXIC_FOLDS, TOXIC_HELD_OUT).alias("held_out"), "score", (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents written to shards of near-equal bytes, and what each shard holds, read back."""
    folder = sharding.write_shards(table(spark, sf_dir, "documents"), SHARDS, work_folder(spark, "shards"))
    text = F.coalesce("text", F.lit(""))
    return sharding.read_shards(spark, folder).select(
        "doc_id", (F.octet_length(text) + sharding.OVERHEAD_BYTES).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def quality_rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The counts and verdicts of the quality rules for every document."""
    return quality_rules.judge(table(spark, sf_dir, "documents"))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A quality score for every document, from a ranking that never saw the held-out labels."""
    docs, aside = table(spark, sf_dir, "documents"), held_out(QUALITY_FOLDS, QUALITY_HELD_OUT)
    model = quality_ranking.train(docs, table(spark, sf_dir, "labels").where(~aside))
    return quality_ranking.score(docs, model).select(
        "doc_id", aside.alias("held_out"), "score",
        (F.col("score") >= quality_ranking.THRESHOLD).cast("int").alias("predicted"))


def license_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licence notices in every document, and the licence that the fullest of them names."""
    found = licenses.find_notices(table(spark, sf_dir, "documents"))
    # A whole licence counts for more than the "all rights reserved" above it.
    best = F.array_max(F.transform("notices", lambda n: F.struct(
        (n["coverage"] ** 2 * (n["last"] - n["first"])).alias("words"), n["coverage"], n["license"])))
    return found.select("doc_id", best["license"].alias("license"), best["coverage"].alias("coverage"),
                        F.size("notices").alias("n_notices"), "notices")


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document its class of near duplicates and how many documents it is linked to."""
    return near_duplicates.near_duplicates(table(spark, sf_dir, "documents")).select("doc_id", "class_id", "n_links")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 ids: where each piece of a document lies."""
    packed = packing.pack(table(spark, sf_dir, "documents"), tokenizer_file("word_bpe_49k.json"), END_OF_PACKED)
    piece = packed.select("sequence_id", "ids", F.explode("pieces").alias("piece"))
    ids = F.col("ids").substr((F.col("piece.offset") * 4 + 1).cast("int"), (F.col("piece.length") * 4).cast("int"))
    return piece.select("piece.doc_id", "piece.start", "piece.length", F.crc32(ids).alias("ids_crc32"), "piece.doc_tokens",
                        "sequence_id", "piece.offset")


def tokenizer_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how usual its links are in the corpus."""
    index = alignment.index_alignments(table(spark, sf_dir, "documents"), tokenizer_file("byte_bpe_50k.json"),
                                       tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    aligned = alignment.alignments(index).select("block", "position", "doc_id", "n_a", "n_b", "n_groups", "n_links", digest)
    scores = alignment.link_scores(index, alignment.pair_counts(index))
    return aligned.join(scores, ["block", "position"], "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256")


def vector_codes_and_errors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All embeddings as codes of 16 parts, with the error of each vector and of each label."""
    codes, codebooks = vector_codes.compress(table(spark, sf_dir, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return vector_codes.with_label_errors(codes).select("vec_id", "code", "error", "label_error",
                                                        F.lit(digest).alias("codebooks_sha256"))
