"""Packs tokenised documents into sequences of a fixed capacity with little padding.

The plan is made on the histogram of piece lengths, not on documents: best fit, longest first,
places counts of equal pieces at once. Each piece then takes a planned slot by its rank among
the pieces of its length, so the plan stays as small as the capacity however many documents
there are.
"""

from __future__ import annotations

import bisect
import os
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.tables import saved, text_of
from tillroll.llm.word_ids import word_encoder
from tillroll.sources.layers import read_table

CAPACITY = 2048
SEPARATOR = 0
#: Rows that one task ranks at most, on average.
RANKED_ROWS = 500_000


def _cut(tokenizer_json: str, capacity: int):
    """Rows of place, length and checksum per piece."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_json, "<u4")
        for batch in batches:
            out: list[tuple] = []
            for row, doc, text in zip(*(batch.column(c).to_pylist() for c in ("row_id", "doc_id", "text")), strict=True):
                ids = encoder.encode(text) + SEPARATOR.to_bytes(4, "little")
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    out.append((row, doc, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            if out:
                kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)], ["row_id", "doc_id", "piece", "start", "length", "ids_crc32"])

    return run


def plan_slots(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Best fit, longest first, over ``{length: count}``.

    Returns runs ``(length, first rank, last rank, first sequence, offset)``: the pieces of
    these ranks go to consecutive sequences at the same offset.
    """
    slots, opened = [], 0
    rooms: dict[int, list[tuple[int, int]]] = {}  # free room -> runs (first sequence, count)
    order: list[int] = []  # the keys of rooms, sorted

    def add(room: int, run: tuple[int, int]) -> None:
        if room:
            if room not in rooms:
                bisect.insort(order, room)
            rooms.setdefault(room, []).append(run)

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect.bisect_left(order, length)
            if at == len(order):
                fresh = -(-left // (capacity // length))
                add(capacity, (opened, fresh))
                opened += fresh
                continue
            room = order[at]
            first, n = rooms[room].pop()
            if not rooms[room]:
                del rooms[room], order[at]
            took = min(n, left)
            slots.append((length, rank, rank + took - 1, first, capacity - room))
            add(room - length, (first, took))
            if took < n:
                add(room, (first + took, n - took))
            rank, left = rank + took, left - took
    return slots


def packed(docs: DataFrame, tokenizer_json: str, capacity: int = CAPACITY) -> DataFrame:
    """One row per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.

    A document is its ids and a closing separator; only longer ones are cut, every
    ``capacity`` ids. Null and empty texts are a lone separator; repeated rows are packed each;
    an empty table gives an empty result.
    """
    spark = docs.sparkSession
    rows = docs.select(F.monotonically_increasing_id().alias("row_id"), F.col("doc_id").cast("long").alias("doc_id"), text_of("text").cast("binary").alias("text"))
    pieces = saved(rows.mapInArrow(_cut(tokenizer_json, capacity), "row_id long, doc_id long, piece int, start long, length long, ids_crc32 long"), "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most capacity rows
    slots = spark.createDataFrame(plan_slots(counts, capacity), "length long, low long, high long, sequence long, offset long")

    # The rank within a length is counted in parts, so that a very common length is shared out.
    parts = max(1, sum(counts.values()) // RANKED_ROWS)
    pieces = pieces.withColumn("part", F.pmod(F.xxhash64("row_id", "piece"), F.lit(parts)))
    before = pieces.groupBy("length", "part").count()
    before = before.select("length", "part", (F.sum("count").over(Window.partitionBy("length").orderBy("part")) - F.col("count")).alias("before"))
    rank = F.row_number().over(Window.partitionBy("length", "part").orderBy("row_id", "piece")) - 1
    ranked = pieces.withColumn("in_part", rank).join(before, ["length", "part"]).withColumn("rank", F.col("in_part") + F.col("before"))
    slots = F.broadcast(slots.withColumnRenamed("length", "of"))  # a few rows per length up to the capacity
    ranked = ranked.join(slots, (F.col("length") == F.col("of")) & F.col("rank").between(F.col("low"), F.col("high")))
    return ranked.select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("sequence") + F.col("rank") - F.col("low")).alias("sequence_id"), "offset")


def word_tokenizer(folder: str | None = None) -> str:
    """The word tokenizer's definition, from ``folder`` or the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document packed into sequences of 2,048 tokens."""
    return packed(read_table(spark, folder, "documents"), word_tokenizer())
