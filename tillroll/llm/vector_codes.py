"""Short codes for vectors: each part of a vector is replaced by its nearest codebook entry.

Codebooks are learned over all vectors in rounds of assigning parts and averaging. Parts fall
into the cells of a coarse grid, and a cell remembers the entries that can be nearest anywhere
in its box: those whose least distance to the box isn't beyond another entry's greatest one. Only
these are compared exactly with the cell's parts, in whole numbers, so every machine gets the
same codes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.tables import saved
from tillroll.sources.layers import read_table

PARTS, ENTRIES, ROUNDS = 4, 256, 4
SCALE = 1024
#: Side of a grid cell, in scaled units.
CELL = 32
#: Cells that a task remembers; beyond that it starts anew.
KNOWN_CELLS = 50_000
#: Scaled components are held within this, so that distances fit 64 bits for up to 2**8 components a part.
LARGEST = 1 << 25


class NearestEntries:
    """Finds the nearest entry of one codebook for many parts at once."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.cells: dict[bytes, np.ndarray] = {}

    def _candidates(self, cells: np.ndarray) -> list[np.ndarray]:
        """For each cell, the entries that no other entry dominates across its box."""
        entries = self.entries.astype(np.float64)
        middle = cells * float(CELL) + (CELL - 1) / 2
        squares = (middle**2).sum(axis=1)[:, None] + (entries**2).sum(axis=1)
        slack = 1 + squares.max(axis=1, keepdims=True) * 1e-12
        away = np.sqrt(np.maximum(squares - 2 * middle @ entries.T, 0) + slack)
        # First by the ball around the box, which needs one matrix product, then by the box itself.
        reach = np.sqrt(cells.shape[1]) * (CELL - 1) / 2
        cell, entry = np.nonzero(away <= away.min(axis=1, keepdims=True) + 2 * reach + slack / away)
        low = cells[cell] * CELL
        below, above = low - self.entries[entry], self.entries[entry] - (low + CELL - 1)
        least = (np.maximum(np.maximum(below, above), 0) ** 2).sum(axis=1)
        greatest = (np.maximum(np.abs(below), np.abs(above)) ** 2).sum(axis=1)
        starts = np.searchsorted(cell, np.arange(len(cells)))
        open_ = least <= np.minimum.reduceat(greatest, starts)[cell]
        cell, entry = cell[open_], entry[open_]
        return np.split(entry, np.searchsorted(cell, np.arange(1, len(cells))))

    def find(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of each part's nearest entry, the lower one of equals, and its squared distance."""
        grid = np.ascontiguousarray(parts // CELL)
        keys, first, cell = np.unique(grid.view(f"V{grid.itemsize * grid.shape[1]}").ravel(), return_index=True, return_inverse=True)
        keys = [k.tobytes() for k in keys]
        if len(self.cells) + len(keys) > KNOWN_CELLS:
            self.cells.clear()
        new = [i for i, k in enumerate(keys) if k not in self.cells]
        for at in range(0, len(new), 4096):
            block = new[at : at + 4096]
            self.cells.update(zip((keys[i] for i in block), self._candidates(grid[first[block]]), strict=True))
        lists = [self.cells[k] for k in keys]
        sizes = np.array([len(x) for x in lists])
        begins, entries = np.cumsum(sizes) - sizes, np.concatenate(lists)

        each = sizes[cell]
        starts = np.cumsum(each) - each
        owner = np.repeat(np.arange(len(parts)), each)
        entry = entries[np.arange(len(owner)) - starts[owner] + begins[cell[owner]]]
        distance = ((parts[owner] - self.entries[entry]) ** 2).sum(axis=1)
        best = np.minimum.reduceat(distance, starts)
        hits = np.flatnonzero(distance == best[owner])
        return entry[hits[np.searchsorted(owner[hits], np.arange(len(parts)))]], best


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    """The batch's vectors as rows of numbers, some thousand at a time, each with its first row."""
    vectors = batch.column("vector")
    for at in range(0, len(vectors), 8192):
        part = vectors.slice(at, 8192)
        yield at, part.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(part), PARTS, -1)


def _sums(codebooks: np.ndarray):
    """Per part and entry, the sum and number of the parts that are nearest to it in the task's rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nearest = [NearestEntries(c) for c in codebooks]
        total, count = np.zeros_like(codebooks), np.zeros(codebooks.shape[:2], np.int64)
        for batch in batches:
            for _, vectors in _blocks(batch):
                for p, search in enumerate(nearest):
                    entry, _ = search.find(vectors[:, p])
                    np.add.at(total[p], entry, vectors[:, p])
                    count[p] += np.bincount(entry, minlength=count.shape[1])
        part, entry = np.nonzero(count)
        yield pa.RecordBatch.from_arrays(
            [pa.array(part, pa.int32()), pa.array(entry, pa.int32()), pa.array(count[part, entry]), pa.array(list(total[part, entry]), pa.list_(pa.int64()))], ["part", "entry", "n", "total"]
        )

    return run


def _codes(codebooks: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nearest = [NearestEntries(c) for c in codebooks]
        for batch in batches:
            for at, vectors in _blocks(batch):
                found = [search.find(vectors[:, p]) for p, search in enumerate(nearest)]
                codes = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8)
                rows = batch.slice(at, len(vectors))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("vec_id"), rows.column("label"), pa.array([c.tobytes().hex() for c in codes]), pa.array(sum(d for _, d in found))], ["vec_id", "label", "code", "error"]
                )

    return run


def whole_vectors(rows: DataFrame, vector: str = "embedding") -> DataFrame:
    """``vec_id, label, vector`` with components in whole units of ``1 / SCALE``, rounded down.

    Rows without a vector, or with a component that is null or not finite, are left out.
    Components beyond :data:`LARGEST` units count as that many.
    """
    x = F.col(vector)
    finite = F.forall(x, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < float("inf")), F.lit(False)))
    scaled = F.transform(x, lambda c: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(c.cast("double") * SCALE))).cast("int"))
    return rows.where(finite & (F.size(x) > 0)).select("vec_id", "label", scaled.alias("vector"))


def learned_codebooks(vectors: DataFrame, rounds: int = ROUNDS) -> np.ndarray:
    """The codebooks as an array by part, entry and component.

    They start as the vectors with the smallest ids. Only sums per entry come to the driver, added
    up by Spark, so what it holds doesn't grow with the vectors.
    """
    first = [r["vector"] for r in vectors.orderBy("vec_id", "vector").limit(ENTRIES).collect()]
    if len({len(v) for v in first}) > 1 or first and len(first[0]) % PARTS:
        raise ValueError(f"vectors must all have the same number of components, divisible by {PARTS}")
    size = len(first[0]) // PARTS if first else 0
    codebooks = np.array(first, np.int64).reshape(len(first), PARTS, size).transpose(1, 0, 2).copy()
    for _ in range(rounds if first else 0):
        sums = vectors.mapInArrow(_sums(codebooks), "part int, entry int, n long, total array<long>")
        totals = [F.sum(F.col("total")[i]).alias(f"t{i}") for i in range(size)]
        for r in sums.groupBy("part", "entry").agg(F.sum("n").alias("n"), *totals).collect():
            codebooks[r["part"], r["entry"]] = [r[f"t{i}"] // r["n"] for i in range(size)]
    return codebooks


def compressed(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``vec_id, label, code, error`` of each of the ``vectors``: two hex digits a part and the squared distance."""
    schema = f"vec_id long, label {vectors.schema['label'].dataType.simpleString()}, code string, error long"
    return vectors.mapInArrow(_codes(codebooks), schema)


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The code and error of every embedding, with the summed error of its label."""
    vectors = saved(whole_vectors(read_table(spark, folder, "embeddings")), "vectors")
    codebooks = learned_codebooks(vectors)
    codes = saved(compressed(vectors, codebooks), "codes")
    labels = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return codes.join(labels, F.col("label").eqNullSafe(F.col("of"))).select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
