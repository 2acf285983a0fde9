"""Near-duplicate documents by MinHash, verified on full shingle sets.

Each text becomes the minima of many universal hash functions over its word shingles. Equal
bands of minima bring similar texts together; pairs whose packed minima still agree are
confirmed on their whole shingle sets, and confirmed links form connected components by
alternating large-star and small-star steps. Equal sets are one node throughout, so a large
group of copies costs one node, and no group is expanded into all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.tables import ROW, bits, numbered, only, saved, scratch, text_of
from tillroll.sources.layers import read_table

#: At a similarity of 0.8, a pair shares one of 32 bands of 6 minima with probability 0.9999.
BANDS, ROWS = 32, 6
#: Words of 64 one-bit minima in the finer signature, and the bits in which a pair may differ:
#: at 0.8 a pair differs in 205 of 2,048 on average, and this is 4.5 deviations more.
FINE_WORDS, FINE_BITS = 32, 266
#: Texts of each bucket that all its others are held against first, and the bits in which such a pair may differ.
CENTRES, CENTRE_BITS = 6, 22
#: Percent of the union that two sets must share.
SIMILARITY = 80
SEED = 20240607
BLOCK_BYTES = 4 << 20


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def shingle_sets(texts: list[bytes], width: int) -> list[np.ndarray]:
    """Sorted distinct 64-bit hashes of each text's ``width``-word shingles, A-Z lower-cased.

    A text with fewer words is one shingle of all its words; one without words has none.
    """
    words = [t.lower().split() for t in texts]
    coded = pa.array(chain.from_iterable(words), pa.binary()).dictionary_encode()
    known = np.fromiter((xxhash.xxh3_64_intdigest(w) for w in coded.dictionary.to_pylist()), np.uint64, len(coded.dictionary))
    each = known[coded.indices.to_numpy()] if len(coded) else np.zeros(0, np.uint64)
    prime = np.uint64(0x9E3779B97F4A7C15)
    whole = each[: max(0, len(each) - width + 1)].copy()
    for k in range(1, width):
        whole = whole * prime + each[k : k + len(whole)]
    whole = _mixed(whole)
    sets, at = [], 0
    for n in map(len, words):
        if n >= width:
            sets.append(np.unique(whole[at : at + n - width + 1]))
        else:
            value = np.full(min(n, 1), n, np.uint64)
            for h in each[at : at + n]:
                value = value * prime + h
            sets.append(_mixed(value))
        at += n
    return sets


def signatures(sets: list[np.ndarray], functions: int = BANDS * ROWS, seed: int = SEED) -> np.ndarray:
    """Per set, the minimum of ``a * x + b`` modulo 2**32 for each of the hash functions."""
    rng = np.random.default_rng(seed)
    a = rng.integers(0, 2**32, (functions, 1), np.uint32) | np.uint32(1)
    b = rng.integers(0, 2**32, (functions, 1), np.uint32)
    out = np.full((len(sets), functions), 2**32 - 1, np.uint32)
    for i, s in enumerate(sets):
        x = (s >> np.uint64(32)).astype(np.uint32)
        for at in range(0, len(x), 256):
            hashed = a * x[at : at + 256]
            hashed += b
            np.minimum(out[i], hashed.min(axis=1), out=out[i])
    return out


def _blocks(texts: list[bytes]) -> Iterator[tuple[int, int]]:
    """Ranges of about :data:`BLOCK_BYTES` of text."""
    start = size = 0
    for i, t in enumerate(texts):
        size += len(t)
        if size >= BLOCK_BYTES:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def _packed(minima: np.ndarray) -> np.ndarray:
    """One bit of each minimum, 64 to a word.

    Minima are mixed first: the low bits of ``a * x + b`` differ for every odd ``a`` alike.
    """
    mixed = minima * np.uint32(0x85EBCA6B)
    mixed ^= mixed >> np.uint32(15)
    mixed *= np.uint32(0xC2B2AE35)
    return np.packbits((mixed >> np.uint32(31)).astype(np.uint8), axis=1).view(np.int64)


def _sign(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for i, j in _blocks(texts):
                sets = shingle_sets(texts[i:j], width)
                minima = signatures(sets)
                key = np.zeros((j - i, BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
                for k in range(ROWS):
                    key = _mixed(key * np.uint64(0x9E3779B97F4A7C15) + minima[:, k::ROWS])
                packed = _packed(minima)
                total = [int(s.sum(dtype=np.uint64)) if len(s) else 0 for s in sets]
                other = [int(_mixed(s ^ np.uint64(SEED)).sum(dtype=np.uint64)) if len(s) else 0 for s in sets]
                part = batch.slice(i, j - i)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("row_id"), part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                        pa.array(np.array(total, np.uint64).view(np.int64)), pa.array(np.array(other, np.uint64).view(np.int64)),
                        pa.ListArray.from_arrays(pa.array(np.arange(0, (j - i + 1) * BANDS, BANDS, dtype=np.int32)), pa.array(key.view(np.int64).ravel())),
                        *(pa.array(np.ascontiguousarray(packed[:, k])) for k in range(3)),
                    ],
                    ["row_id", "doc_id", "n_shingles", "set_a", "set_b", "buckets", "m0", "m1", "m2"],
                )

    return run


def _shingle(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for i, j in _blocks(texts):
                sets = [s.tobytes() for s in shingle_sets(texts[i:j], width)]
                yield pa.RecordBatch.from_arrays([batch.column("row_id").slice(i, j - i), pa.array(sets, pa.binary())], ["node", "shingles"])

    return run


def _refine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [np.frombuffer(s, np.uint64) for s in batch.column("shingles").to_pylist()]
        minima = _packed(signatures(sets, 64 * FINE_WORDS, SEED + 1))
        words = [pa.array(np.ascontiguousarray(minima[:, k])) for k in range(FINE_WORDS)]
        yield pa.RecordBatch.from_arrays([batch.column("node"), *words], ["node", *(f"f{k}" for k in range(FINE_WORDS))])


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        linked = []
        for x, y in zip(batch.column("set_a"), batch.column("set_b"), strict=True):
            x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (x, y))
            both = len(np.intersect1d(x, y, assume_unique=True))
            linked.append(100 * both >= SIMILARITY * (len(x) + len(y) - both))
        yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))


def _alike(x: str, y: str, words: list[str], most: int) -> Column:
    """Whether two nodes' packed minima differ in at most ``most`` bits and their set sizes allow a link."""
    differing = sum((F.bit_count(F.col(f"{x}.{w}").bitwiseXOR(F.col(f"{y}.{w}"))) for w in words), F.lit(0))
    sizes = F.col(f"{x}.n_shingles"), F.col(f"{y}.n_shingles")
    return (100 * F.least(*sizes) >= SIMILARITY * F.greatest(*sizes)) & (differing <= most)


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for the links ``a, b``; the component is its smallest node.

    Only nodes with a link appear, without the smallest of each component.
    """
    edges = saved(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = saved(both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct(), "edges")
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b")).union(low)
        edges = saved(small.distinct(), "edges")


def _links(pairs: DataFrame, shingles: DataFrame) -> DataFrame:
    """Those of the candidate ``pairs`` whose whole sets are similar enough."""
    rows = pairs.distinct().join(shingles.select(F.col("node").alias("b"), F.col("shingles").alias("set_b")), "b")
    rows = rows.join(shingles.select(F.col("node").alias("a"), F.col("shingles").alias("set_a")), "a")
    return saved(rows.select("a", "b", "set_a", "set_b").mapInArrow(_confirm, "a long, b long"), "links")


def near_classes(docs: DataFrame, width: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``row_id, doc_id, n_shingles, component_id, kept``, ``first``.

    ``component_id`` is the smallest id reachable over links; ``kept`` marks the row with that
    id and ``first`` exactly one row of each component, also when ids repeat or are null. Null
    and empty texts link with nothing.
    """
    return _classes(numbered(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))), width)


def _classes(docs: DataFrame, width: int) -> DataFrame:
    """:func:`near_classes` of numbered documents; ``row_id`` is their stored number."""
    rows = docs.select(F.col(ROW).alias("row_id"), F.col("doc_id").cast("long").alias("doc_id"), text_of("text").cast("binary").alias("text"))
    schema = "row_id long, doc_id long, n_shingles long, set_a long, set_b long, buckets array<long>, m0 long, m1 long, m2 long"
    signed = saved(rows.mapInArrow(_sign(width), schema), "signed")
    same = ["n_shingles", "set_a", "set_b"]
    sets = saved(
        signed.where("n_shingles > 0").groupBy(*same).agg(F.min("row_id").alias("node"), F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row_id")).alias("first")), "sets"
    )
    nodes = signed.join(sets.select(F.col("node").alias("row_id")), "row_id", "left_semi")
    nodes = saved(nodes.select(F.col("row_id").alias("node"), "buckets", "n_shingles", "m0", "m1", "m2"), "nodes")
    minima = nodes.drop("buckets")
    placed = nodes.select("node", F.explode("buckets").alias("bucket"))
    centres = [F.min(F.struct(F.xxhash64("node", F.lit(k)), "node"))["node"].alias(f"c{k}") for k in range(CENTRES)]
    shared = placed.groupBy("bucket").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high").select("bucket")
    placed = saved(placed.join(shared, "bucket"), "buckets")
    centres = placed.groupBy("bucket").agg(F.array_distinct(F.array(*centres)).alias("centres"))

    texts = only(rows.select("row_id", "text"), bits(placed, "node"), "row_id")
    shingles = saved(texts.mapInArrow(_shingle(width), "node long, shingles binary"), "shingles")

    # First every text against a few of each of its buckets, the same few in most buckets of a
    # group. This joins nearly all of a group; what it misses is found below.
    star = placed.join(centres, "bucket").select("node", F.explode("centres").alias("centre")).where("node != centre")
    star = star.select(F.least("node", "centre").alias("a"), F.greatest("node", "centre").alias("b")).distinct()
    star = star.join(minima.alias("x"), F.col("a") == F.col("x.node")).join(minima.alias("y"), F.col("b") == F.col("y.node")).where(_alike("x", "y", ["m0", "m1", "m2"], CENTRE_BITS))
    links = _links(star.select("a", "b"), shingles)
    parts = connected_components(links)

    # Then, in buckets that still hold several components, every text outside the largest
    # against the texts of other components, so that no link between components is lost. A
    # finer signature keeps the many pairs just below the limit from being looked up, and a
    # pair counts in the first of its shared buckets only.
    placed = placed.select("bucket", "node").join(parts, "node", "left").withColumn("component", F.coalesce("component", "node"))
    sizes = placed.groupBy("bucket", "component").count().groupBy("bucket").agg(F.max(F.struct("count", "component")).alias("most"), F.count("*").alias("parts"))
    mixed = saved(placed.join(sizes.where("parts > 1").select("bucket", F.col("most.component").alias("main")), "bucket"), "mixed")
    fine = saved(shingles.join(mixed.select("node").distinct(), "node", "left_semi").mapInArrow(_refine, f"node long, {', '.join(f'f{k} long' for k in range(FINE_WORDS))}"), "fine")
    mixed = saved(mixed.join(fine.join(nodes.select("node", "n_shingles", "buckets"), "node"), "node"), "mixed")
    x, y = mixed.where("component != main").alias("x"), mixed.alias("y")
    apart = (F.col("x.bucket") == F.col("y.bucket")) & (F.col("x.component") != F.col("y.component"))
    once = (F.col("y.component") == F.col("y.main")) | (F.col("x.component") < F.col("y.component"))
    alike = _alike("x", "y", [f"f{k}" for k in range(FINE_WORDS)], FINE_BITS)
    first = F.element_at(F.array_intersect("x.buckets", "y.buckets"), 1) == F.col("x.bucket")
    rest = x.join(y, apart & once & alike & first)
    rest = rest.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b"))
    parts = connected_components(links.union(_links(rest, shingles)))

    sets = sets.join(parts, "node", "left").withColumn("component", F.coalesce("component", "node"))
    first = sets.groupBy("component").agg(F.min("first").alias("chosen"))
    found = sets.join(first, "component").select(*same, "chosen")
    alone = F.col("chosen").isNull()
    out = signed.select("row_id", "doc_id", *same).join(found, same, "left")
    component = F.when(alone, F.col("doc_id")).otherwise(F.col("chosen.doc_id"))
    return out.select(
        "row_id", "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"), (alone | (F.col("row_id") == F.col("chosen.row_id"))).alias("first")
    )


def drop_near_copies(docs: DataFrame, width: int = 5) -> DataFrame:
    """The rows of a document table with one document of each component, columns unchanged."""
    rows = numbered(docs)
    with scratch(docs.sparkSession):
        kept = bits(_classes(rows, width).where("first"), "row_id")
    return only(rows, kept).drop(ROW)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its component under links of 0.8 on four-word shingles."""
    return near_classes(read_table(spark, folder, "documents"), width=4).drop("row_id", "first")
