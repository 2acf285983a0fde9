"""Writes token sequences in training order, as binary shards that are read front to back.

Documents are tokenised and joined into sequences of equal length. A keyed Feistel permutation
gives every sequence its place in the shuffled order without sorting by random keys. Sequences are
joined within each scan task, so the same key gives the same order for files read in the same
splits. Each shard holds a range of places as records of fixed size,
so place ``n`` is at a known byte of a known shard and reading can resume anywhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.packing import SEPARATOR, word_tokenizer
from tillroll.llm.tables import saved, text_of
from tillroll.llm.word_ids import word_encoder
from tillroll.sources import layers

LENGTH = 2048
#: A record is its ids as little-endian 16-bit integers and one line feed.
STRIDE = 2 * LENGTH + 1
SHARD_RECORDS = 4096
ROUNDS = 4


def _sequences(tokenizer_json: str, length: int):
    """Sequences of 16-bit ids with the documents in them; a task's last one is filled with 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_json, "<u2")
        rest, inside = b"", []

        def emit(full: list[tuple[bytes, list]]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([f[0] for f in full], pa.binary()), pa.array([f[1] for f in full], pa.list_(pa.int64()))], ["ids", "doc_ids"])

        for batch in batches:
            full = []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                rest += encoder.encode(text) + SEPARATOR.to_bytes(2, "little")
                inside.append(doc)
                while len(rest) >= 2 * length:
                    full.append((rest[: 2 * length], inside))
                    rest = rest[2 * length :]
                    inside = [doc] if rest else []
            if full:
                yield emit(full)
        if rest:
            yield emit([(rest.ljust(2 * length, b"\0"), inside)])

    return run


def permuted(index: np.ndarray, n: int, key: int) -> np.ndarray:
    """The place of each index in a keyed permutation of ``range(n)``.

    A Feistel network permutes the next power of four; places beyond ``n`` walk on along their
    cycle until they fall inside, which keeps the whole a permutation.
    """
    half = np.uint64(max(1, (max(1, n - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = np.random.default_rng(key).integers(0, 2**63, ROUNDS).astype(np.uint64)
    out, walking = index.astype(np.uint64), np.arange(len(index))
    while len(walking):
        left, right = out[walking] >> half, out[walking] & mask
        for k in keys:
            mixed = (right + k) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & mask)
        out[walking] = (left << half) | right
        walking = walking[out[walking] >= n]
    return out.astype(np.int64)


def write_shards(docs: DataFrame, path: str, tokenizer_json: str, key: int = 1, shard_records: int = SHARD_RECORDS) -> None:
    """Writes ``path/shards`` and ``path/places`` (``place, doc_ids``).

    Null and empty texts are a lone separator; repeated rows are written each; an empty table
    gives no shard.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_of("text").cast("binary").alias("text"))
    rows = rows.mapInArrow(_sequences(tokenizer_json, LENGTH), "ids binary, doc_ids array<long>")
    rows = saved(rows.select(F.monotonically_increasing_id().alias("row_id"), "ids", "doc_ids"), "sequences")
    # Row ids are consecutive within a task; the tasks' counts, one row each, make them so overall.
    task = F.shiftright("row_id", 33)
    before = rows.groupBy(task.alias("task")).count()
    before = before.select("task", (F.sum("count").over(Window.orderBy("task")) - F.col("count")).alias("before"))
    total = rows.count()

    @F.pandas_udf("long")
    def place(index: pd.Series) -> pd.Series:
        return pd.Series(permuted(index.to_numpy(), total, key))

    index = F.col("before") + F.col("row_id").bitwiseAND((1 << 33) - 1)
    placed = rows.withColumn("task", task).join(F.broadcast(before), "task").withColumn("place", place(index))
    placed.select("place", "doc_ids").write.parquet(f"{path}/places")
    shards = max(1, -(-total // shard_records))
    records = placed.select("place", (F.col("place") / shard_records).cast("int").alias("shard"), F.col("ids").cast("string").alias("value"))
    records = records.repartitionByRange(shards, "shard").sortWithinPartitions("shard", "place")
    records.select("value", "shard").write.partitionBy("shard").option("lineSep", "\n").text(f"{path}/shards")


def read_shards(spark: SparkSession, path: str, start: int = 0, shard_records: int = SHARD_RECORDS) -> DataFrame:
    """``place, shard, ids`` from place ``start`` on; earlier shards are not opened. No shards give no rows."""
    files = spark.read.format("binaryFile").option("basePath", f"{path}/shards").load(f"{path}/shards")
    if "shard" not in files.columns:  # an empty table's folder
        return spark.createDataFrame([], "place long, shard int, ids binary")
    files = files.where(F.col("shard") >= start // shard_records)
    count = (F.col("length") / STRIDE).cast("int")
    rows = files.select("shard", "content", F.explode(F.sequence(F.lit(0), count - 1)).alias("at"))
    rows = rows.select((F.col("shard").cast("long") * shard_records + F.col("at")).alias("place"), "shard", F.substring("content", F.col("at") * STRIDE + 1, F.lit(2 * LENGTH)).alias("ids"))
    return rows.where(F.col("place") >= start)


def training_order(spark: SparkSession, folder: str) -> DataFrame:
    """Every sequence read back from the shards: its place, shard, documents and checksum."""
    path = layers.work_root(spark, "training")
    write_shards(layers.read_table(spark, folder, "documents"), path, word_tokenizer())
    read = read_shards(spark, path).select("place", "shard", F.crc32("ids").alias("ids_crc32"))
    return read.join(spark.read.parquet(f"{path}/places"), "place")
