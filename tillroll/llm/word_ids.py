"""Token ids of whole texts by a word tokenizer, each distinct word encoded once."""

from __future__ import annotations

import json
import os
import re
import sys
import zlib
from array import array
from collections.abc import Callable
from types import ModuleType

import regex

#: Words or pieces that a Python worker remembers before it starts afresh.
KNOWN = 400_000
#: Words of ASCII and Latin letters and signs, whose composed form is the text itself.
LATIN = re.compile("[!-~\u00a1-\u024f]+")
#: The tokenizer's split pattern.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
#: Stands for the end-of-word suffix; no UTF-8 text has this byte.
WORD_END = b"\xff"


def of_worker(name: str, make: Callable[[], object]) -> object:
    """An object made once in each Python worker and shared by the tasks that run in it."""
    store = vars(sys.modules.setdefault("_tillroll_worker", ModuleType("_tillroll_worker")))
    if name not in store:
        store[name] = make()
    return store[name]


def _merger(model: dict) -> Callable[[bytes], list[int]]:
    """Merges the bytes of one piece by the ids of a byte-level vocabulary with word ends."""
    import tiktoken

    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that the vocabulary writes as themselves
    others = (b for b in range(256) if b not in shown)
    byte = {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(others)}
    suffix = model["end_of_word_suffix"]
    ranks = {}
    for token, i in model["vocab"].items():
        stem = token.removesuffix(suffix)
        if not token.startswith("<|"):
            ranks[bytes(map(byte.__getitem__, stem)) + (WORD_END if stem != token else b"")] = i
    return tiktoken.Encoding("words", pat_str=r"\S+", mergeable_ranks=ranks, special_tokens={})._core_bpe.encode_single_piece


class WordEncoder:
    """Encodes texts with a tokenizer that never joins words across white space or by case.

    Latin words need no normalising but for their case: those are split here and merged by
    rank. All others go through the tokenizer itself. Both give the same
    ids, because each token of the vocabulary, encoded by itself, is one token.
    """

    def __init__(self, tokenizer_json: str, kind: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer, self.kind, self.known = Tokenizer.from_str(tokenizer_json), kind, {}
        self.tokenizer.encode_special_tokens = True
        self.merge = _merger(json.loads(tokenizer_json)["model"])

    def _ids(self, word: bytes) -> list[int]:
        text = word.decode("utf-8", "replace")
        if LATIN.fullmatch(text):
            return [i for piece in PIECES.findall(text.lower()) for i in self.merge(piece.encode() + WORD_END)]
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _learn(self, words: set[bytes]) -> None:
        code = "H" if self.kind == "<u2" else "I"
        self.known.update((w, array(code, self._ids(w)).tobytes()) for w in words)

    def encode(self, text: bytes) -> bytes:
        words = text.lower().split()
        new = {w for w in words if w not in self.known}
        if new:
            if len(self.known) + len(new) > KNOWN:
                self.known.clear()
                new = set(words)
            self._learn(new)
        return b"".join(map(self.known.__getitem__, words))


def word_encoder(tokenizer_json: str, kind: str) -> WordEncoder:
    """The worker's encoder to ids of a NumPy type such as ``<u4``."""
    return of_worker(f"{kind}-{zlib.crc32(tokenizer_json.encode())}", lambda: WordEncoder(tokenizer_json, kind))
