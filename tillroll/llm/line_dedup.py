"""Removes passages that repeat across documents, found as windows of three lines.

Windows overlap, so a longer repeated passage is covered by several of them and goes as a
whole. A long line is a paragraph, so each of its sentences counts as a line. One or two lines
are a window as well if they hold many words or if they begin, end or make up their text. The
first occurrence, by document id and line, stays.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.tables import ROW, numbered, saved, text_of
from tillroll.sources.layers import read_table

WINDOW = 3
#: A line of more words is taken apart at its sentence ends; fewer than three lines with more words are a window too.
LONG_WORDS = 50
SENTENCE = re.compile(rb"""[.!?]["')\]]*[\x20\x09-\x0D]+""")
#: Stand for the start and the end of a text; evened lines never hold these bytes.
START, END = b"\x0b", b"\x0c"
BLOCK_ROWS = 500


def split_lines(text: bytes) -> tuple[list[bytes], list[int], list[list[bytes]]]:
    """The text's lines, long ones by sentence, with the number of the whole line and the words of each."""
    lines, whole, words = [], [], []
    for k, line in enumerate(text.split(b"\n")):
        found = line.split()
        if len(found) <= LONG_WORDS:
            lines.append(line)
            whole.append(k)
            words.append(found)
            continue
        at = 0
        for end in [*(m.end() for m in SENTENCE.finditer(line)), len(line)]:
            if end > at:
                lines.append(line[at:end])
                whole.append(k)
                words.append(lines[-1].split())
            at = end
    return lines, whole, words


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_ROWS):
            part = batch.slice(start, BLOCK_ROWS)
            owner, first, last, digests = [], [], [], []
            for row, text in enumerate(part.column("text").to_pylist()):
                words = split_lines(text)[2]
                n, even, sizes = len(words), [START, *map(b" ".join, words), END], [0, *map(len, words), 0]
                for i in range(n):
                    spans = [(i, i + WINDOW)]
                    if sizes[i] + sizes[i + 1] > LONG_WORDS and i:
                        spans += [(i, i + 2)] if sizes[i] <= LONG_WORDS else [(i, i + 1), (i, i + 2)]
                    for a, b in spans:
                        if any(sizes[a:b]):
                            owner.append(row)
                            first.append(max(a, 1) - 1)
                            last.append(min(b - 1, n) - 1)
                            digests.append(xxhash.xxh3_128_digest(b"\n".join(even[a:b])))
                if sizes[n] > LONG_WORDS:
                    owner.append(row)
                    first.append(n - 1)
                    last.append(n - 1)
                    digests.append(xxhash.xxh3_128_digest(even[n]))
            keys = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
            at = pa.array(owner, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [part.column("row_id").take(at), part.column("doc_id").take(at), pa.array(first, pa.int32()), pa.array(last, pa.int32()), pa.array(keys[:, 0].copy()), pa.array(keys[:, 1].copy())],
                ["row_id", "doc_id", "at", "last", "a", "b"],
            )


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``row_id, removed`` of numbered documents: line numbers (from 0) that later occurrences of a window cover.

    Lines are those of :func:`split_lines`, compared with white space evened out. Windows
    without a word never count. Only rows that lose lines appear.
    """
    rows = docs.select(F.col(ROW).alias("row_id"), "doc_id", text_of("text").cast("binary").alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    windows = saved(rows.mapInArrow(_windows, f"row_id long, doc_id {kind}, at int, last int, a long, b long"), "windows")
    # What is joined is saved first, so that a very common window is shared out among tasks.
    repeated = saved(windows.groupBy("a", "b").count().where("count > 1").select("a", "b"), "keys")
    found = saved(windows.join(repeated, ["a", "b"]), "repeated")
    place = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "row_id", "at")
    first = saved(found.groupBy("a", "b").agg(F.min(place).alias("first")), "first")
    later = found.join(first, ["a", "b"]).where((F.col("row_id") != F.col("first.row_id")) | (F.col("at") != F.col("first.at")))
    covered = F.array_sort(F.array_distinct(F.flatten(F.transform(F.collect_set(F.struct("at", "last")), lambda p: F.sequence(p["at"], p["last"])))))
    return later.groupBy("row_id").agg(covered.alias("removed"))


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, texts = [], []
        for text, removed in zip(batch.column("text").to_pylist(), batch.column("removed").to_pylist(), strict=True):
            lines, whole, _ = split_lines(text)
            counts.append(len(lines))
            if removed:
                gone, kept = set(removed), {}
                for i, line in enumerate(lines):
                    if i not in gone:
                        kept.setdefault(whole[i], []).append(line)
                text = b"\n".join(map(b"".join, kept.values()))
            texts.append(text)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts, pa.int32()), batch.column("removed"), pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "n_lines", "removed", "text"])


def without_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_lines, removed, text`` per row: the text without its repeats.

    Lines are counted as :func:`split_lines` gives them. Null and empty texts come back empty;
    of repeated rows the first keeps its lines.
    """
    docs = numbered(docs.select("doc_id", "text"))
    rows = docs.select(F.col(ROW).alias("row_id"), "doc_id", text_of("text").cast("binary").alias("text")).join(repeated_lines(docs), "row_id", "left")
    rows = rows.select("doc_id", "text", F.coalesce("removed", F.array().cast("array<int>")).alias("removed"))
    return rows.mapInArrow(_without, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_lines int, removed array<int>, text string")


def line_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier place already has."""
    return without_repeats(read_table(spark, folder, "documents"))
