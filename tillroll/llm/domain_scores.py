"""Scores documents by how much better a model of good text predicts them than one of all text.

Two bigram models, equal in vocabulary and smoothing, are counted over all documents and over
the labelled good ones. A document's score is the difference of their losses per word.

Every word and pair of words has its own count, told apart by 64-bit hashes. Blocks of
documents send their distinct words and pairs with their counts to the part of the hashes that
adds them up, and get the totals back. A common pair is thus sent once a block, and no task
or driver holds a whole model.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.tables import ROW, bits, flagged, numbered, saved, text_of
from tillroll.sources.layers import read_table

#: Weight of the pair estimate against the single-word estimate.
PAIR_WEIGHT = 0.7
#: Rows whose numbers differ only in this many last bits are a block.
BLOCK_BITS = 11
#: Bytes of text for each part of the hashes.
PART_BYTES = 8 << 20
#: What is counted: words, pairs of a word and the one before it, and beginnings of texts.
WORD, PAIR, BEGINNING = range(3)


def _words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words of all texts in a row, and each text's word count."""
    words = [t.lower().split() for t in texts]
    coded = pa.array(chain.from_iterable(words), pa.binary()).dictionary_encode()
    known = np.fromiter((xxhash.xxh3_64_intdigest(w) for w in coded.dictionary.to_pylist()), np.uint64, len(coded.dictionary))
    return (known[coded.indices.to_numpy()] if len(coded) else known), np.array([len(w) for w in words], np.int64)


def _pairs(words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each word with the one before it, and where texts begin."""
    starts = (np.cumsum(counts) - counts)[counts > 0]
    before = np.roll(words, 1)
    before[starts] = 0
    return before * np.uint64(0x9E3779B97F4A7C15) + words, starts


def _binary(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """The bytes of ``values`` between each two ``cuts``."""
    offsets = (cuts * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def _count(parts: int):
    """Per block, kind and part of the hashes: distinct hashes in order with their counts in both models."""
    edges = np.array([(k << 64) // parts for k in range(1, parts)], np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("row_id").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(rows >> BLOCK_BITS)) + 1).tolist(), len(rows)]
            for i, j in zip(cuts, cuts[1:], strict=False):
                if i == j:
                    continue
                part = batch.slice(i, j - i)
                words, counts = _words(part.column("text").to_pylist())
                pairs, starts = _pairs(words, counts)
                models = [np.repeat(np.array(part.column(m).to_pylist(), bool), counts) for m in ("background", "target")]
                for kind, hashes, of in ((WORD, words, models), (PAIR, pairs, models), (BEGINNING, np.zeros(len(starts), np.uint64), [m[starts] for m in models])):
                    distinct, at = np.unique(hashes, return_inverse=True)
                    n = [np.bincount(at, m, len(distinct)).astype(np.int32) for m in of]
                    ends = np.concatenate([[0], np.searchsorted(distinct, edges), [len(distinct)]])
                    full = np.flatnonzero(np.diff(ends))
                    ends = np.append(ends[full], len(distinct))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(full), kind, np.int32)), pa.array(full.astype(np.int64)), pa.array(np.full(len(full), rows[i])), _binary(distinct, ends), *(_binary(x, ends) for x in n)],
                        ["kind", "part", "first", "hashes", "background", "target"],
                    )

    return run


def _total(table: pa.Table) -> pa.Table:
    """The totals of each row's hashes; the first row also has the part's sums."""
    joined = lambda name, kind: np.frombuffer(b"".join(table[name].to_pylist()), kind)
    distinct, at = np.unique(joined("hashes", np.uint64), return_inverse=True)
    cuts = np.concatenate([[0], np.cumsum([len(x) // 8 for x in table["hashes"].to_pylist()])])
    totals = [np.bincount(at, joined(m, np.int32), len(distinct)).astype(np.int64) for m in ("background", "target")]
    once = lambda n: pa.array([int(n), *[0] * (table.num_rows - 1)], pa.int64())
    return pa.table(
        {c: table[c] for c in ("kind", "part", "first")} | {m: _binary(t[at], cuts) for m, t in zip(("background", "target"), totals, strict=True)} | {"distinct": once(len(distinct)), "all_background": once(totals[0].sum()), "all_target": once(totals[1].sum())}
    )


def _score(vocabulary: int, sums: dict[str, int]):
    def run(texts: pa.Table, totals: pa.Table) -> pa.Table:
        texts, totals = texts.sort_by("row_id"), totals.sort_by([("first", "ascending"), ("kind", "ascending"), ("part", "ascending")])
        rows, first, kinds = texts["row_id"].to_numpy(), totals["first"].to_numpy(), totals["kind"].to_numpy()
        # Rows before the first counted ones, or between them and the next, have no words.
        cuts = [0, *np.searchsorted(rows, np.unique(first)[1:]).tolist(), len(rows)]
        out = {"target": [], "background": []}
        sizes = []
        for k, (i, j) in enumerate(zip(cuts, cuts[1:], strict=False)):
            words, counts = _words(texts["text"].slice(i, j - i).to_pylist())
            sizes.append(counts)
            pairs, starts = _pairs(words, counts)
            word_at, pair_at = (np.unique(x, return_inverse=True)[1] for x in (words, pairs))
            owner = np.repeat(np.arange(len(counts)), counts)
            mine = first == np.unique(first)[k] if len(first) else np.zeros(0, bool)
            for model, losses in out.items():
                found = [np.frombuffer(b"".join(totals[model].filter(pa.array(mine & (kinds == kind))).to_pylist()), np.int64) for kind in (WORD, PAIR, BEGINNING)]
                single, pair = found[WORD][word_at], found[PAIR][pair_at]
                before = np.roll(single, 1)
                before[starts] = found[BEGINNING][0] if len(starts) else 0
                chance = PAIR_WEIGHT * pair / np.maximum(before, 1) + (1 - PAIR_WEIGHT) * (single + 1) / (sums[model] + vocabulary)
                losses.append(np.bincount(owner, -np.log(chance), len(counts)) / np.maximum(counts, 1))
        scored = pa.table({"doc_id": texts["doc_id"], "n_words": np.concatenate(sizes), "target_loss": np.concatenate(out["target"]), "background_loss": np.concatenate(out["background"])})
        return scored.filter(texts["background"])

    return run


def _texts(docs: DataFrame, *more: str) -> DataFrame:
    """The documents' ids and texts, saved once with a number a row."""
    text = text_of("text").cast("binary")
    return numbered(docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), F.octet_length(text).alias("bytes"), *more))


def _scores(rows: DataFrame) -> DataFrame:
    """Scores of the rows marked ``background``, which that model is counted over; ``target`` marks the other's."""
    rows = rows.withColumnRenamed(ROW, "row_id")
    parts = 1 + (rows.agg(F.sum("bytes")).first()[0] or 0) // PART_BYTES
    counted = rows.select("row_id", "text", "background", "target").mapInArrow(_count(parts), "kind int, part long, first long, hashes binary, background binary, target binary")
    schema = "kind int, part long, first long, background binary, target binary, distinct long, all_background long, all_target long"
    totals = saved(counted.groupBy("kind", "part").applyInArrow(_total, schema), "totals")
    words = totals.where(F.col("kind") == WORD).agg(F.sum("distinct"), F.sum("all_background"), F.sum("all_target")).first()
    vocabulary, background, target = (n or 0 for n in words)
    block = lambda row: F.shiftright(row, BLOCK_BITS).alias("block")
    texts = rows.select("row_id", "doc_id", "text", "background", block("row_id"))
    totals = totals.select("kind", "part", "first", "background", "target", block("first"))
    score = _score(vocabulary, {"background": background, "target": target})
    scored = texts.groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(score, "doc_id long, n_words long, target_loss double, background_loss double")
    return scored.withColumn("score", F.col("background_loss") - F.col("target_loss"))


def domain_scores(docs: DataFrame, target: DataFrame) -> DataFrame:
    """``doc_id, n_words, target_loss, background_loss, score`` per row of ``docs``.

    ``target`` holds the texts to resemble. A higher score means closer to them. Texts without
    words, null ones included, score 0; without any target text its model falls back to word
    frequencies that are all alike.
    """
    marked = lambda df, background: df.select("doc_id", "text", F.lit(background).alias("background"), F.lit(not background).alias("target"))
    return _scores(_texts(marked(docs, True).union(marked(target, False)), "background", "target"))


def good_text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document scored by its likeness to the documents labelled as good."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    rows = _texts(docs)
    good = rows.select(ROW, "doc_id").join(labels.where("quality = 1").select("doc_id"), "doc_id", "left_semi")
    return _scores(flagged(rows, bits(good), "target").withColumn("background", F.lit(True)))
