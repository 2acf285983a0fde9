"""Byte-level BPE as a finite-state transducer, with streaming decoding.

The merges are run as a transducer over bytes: at each place in a piece it can read any token
that merging leaves apart from the one before. One path alone leads to the piece's end, and to
any place within it, so long tokens are tried first and a place that led nowhere is not entered
again. Nothing is kept of a path: rare words, of which large corpora have many, take no room.
"""

from __future__ import annotations

import base64
import codecs
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.tables import text_of
from tillroll.llm.word_ids import of_worker
from tillroll.sources.layers import read_table

#: The split pattern of the public 50k byte-level vocabulary, with its most frequent case, words,
#: first: no other case matches where that one does. Each match is encoded by itself.
SPLIT = r""" ?\p{L}+|'s|'t|'re|'ve|'m|'ll|'d| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces and pairs of tokens that a Python worker remembers, and the longest such piece.
KNOWN, KNOWN_PAIRS, LONGEST_KNOWN = 300_000, 400_000, 40
#: Rows encoded or decoded at once.
ROWS = 256
BLOCK = 4096


class Transducer:
    """Encodes pieces of bytes by the ranks ``{token bytes: id}``."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.tokens = ranks, {i: t for t, i in ranks.items()}
        self.open = {t[:k] for t in ranks for k in range(len(t))}  # beginnings of tokens
        self.follows: dict[int, bool] = {}

    def merged(self, text: bytes) -> list[int]:
        """Plain merging by lowest rank, used on two tokens to see whether they stay apart."""
        parts = [text[i : i + 1] for i in range(len(text))]
        while len(parts) > 1:
            rank, i = min((self.ranks.get(parts[i] + parts[i + 1], len(self.ranks) * 2), i) for i in range(len(parts) - 1))
            if rank == len(self.ranks) * 2:
                break
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return [self.ranks[p] for p in parts]

    def may_follow(self, a: int, b: int) -> bool:
        """Whether token ``b`` can come right after ``a``; after none (-1), any can."""
        if a < 0:
            return True
        pair = a << 32 | b
        found = self.follows.get(pair)
        if found is None:
            if len(self.follows) >= KNOWN_PAIRS:
                self.follows.clear()
            found = self.follows[pair] = self.merged(self.tokens[a] + self.tokens[b]) == [a, b]
        return found

    def readable(self, piece: bytes, start: int) -> list[tuple[int, int]]:
        """The tokens that ``piece`` has at ``start``, with their ends, longest last."""
        found, ranks, opened = [], self.ranks, self.open
        for end in range(start + 1, len(piece) + 1):
            text = piece[start:end]
            token = ranks.get(text)
            if token is not None:
                found.append((token, end))
            if text not in opened:
                break
        return found

    def encode(self, piece: bytes) -> list[int]:
        out, places, choices, dead = [-1], [0], [self.readable(piece, 0)], set()
        while places[-1] < len(piece):
            if not choices[-1]:
                choices.pop()
                out.pop()
                dead.add(places.pop())
                continue
            token, end = choices[-1].pop()
            if end not in dead and self.may_follow(out[-1], token):
                out.append(token)
                places.append(end)
                choices.append(self.readable(piece, end))
        return out[1:]


def read_ranks(folder: str | None = None) -> dict[bytes, int]:
    """The 50k byte-level ranks, from ``folder`` or the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def _few_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in parts of ``ROWS`` rows: ids take several times the room of their text."""
    for batch in batches:
        for i in range(0, batch.num_rows, ROWS):
            yield batch.slice(i, ROWS)


def _encode(ranks: dict[bytes, int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer, split, known, older = of_worker(f"bpe-{hash(frozenset(ranks.items()))}", lambda: (Transducer(ranks), regex.compile(SPLIT), {}, {}))

        def ids_of(piece: str) -> bytes:
            ids = older.get(piece) or np.array(transducer.encode(piece.encode()), "<u4").tobytes()
            if len(piece) <= LONGEST_KNOWN:
                if len(known) >= KNOWN:  # pieces met again among the next ones stay known
                    older.clear()
                    older.update(known)
                    known.clear()
                known[piece] = ids
            return ids

        for batch in _few_rows(batches):
            ids = [b"".join([known.get(p) or ids_of(p) for p in split.findall(t.decode("utf-8", "replace"))]) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return run


def decode_stream(blocks: Iterator[np.ndarray], tokens: list[bytes]) -> Iterator[str]:
    """Text of id blocks as they arrive; characters split between tokens wait for their rest."""
    machine = codecs.getincrementaldecoder("utf-8")("replace")
    for block in blocks:
        yield machine.decode(b"".join([tokens[i] for i in block.tolist()]))
    yield machine.decode(b"", final=True)


def _decode(ranks: dict[bytes, int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = sorted(ranks, key=ranks.get)
        for batch in _few_rows(batches):
            texts = []
            for ids in batch.column("ids").to_pylist():
                ids = np.frombuffer(ids, "<u4")
                texts.append("".join(decode_stream((ids[i : i + BLOCK] for i in range(0, len(ids), BLOCK)), tokens)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "decoded"])

    return run


def encode(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``doc_id, ids`` per row; ids are little-endian 32-bit integers, none for null or empty texts."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_of("text").cast("binary").alias("text")).mapInArrow(_encode(ranks), "doc_id long, ids binary")


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``encoded`` with the text of its ids as ``decoded``."""
    return encoded.select("doc_id", "ids").mapInArrow(_decode(ranks), "doc_id long, ids binary, decoded string")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded and decoded again: token count and digests of ids and text."""
    ranks = read_ranks()
    rows = decode(encode(read_table(spark, folder, "documents"), ranks), ranks)
    return rows.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
