"""Spelling variants against a comparison of every word with every other."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

from tillroll.llm import spelling

SCHEMA = "doc_id long, text string, word string, n int"


def near(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter makes ``a`` from ``b``."""
    a, b = sorted((a, b), key=len)
    same = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a != b and a[same + (len(a) == len(b)) :] == b[same + 1 :]


def expected(counts: dict[str, int]) -> set[tuple]:
    forms, found = {}, {}
    for w, n in counts.items():
        others = [v for v in counts if abs(len(v) - len(w)) < 2 and near(v, w)]
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        forms[w] = best if best and counts[best] >= 5 * n else None
        found[w] = len(others)

    def root(w: str) -> str:
        return root(forms[w]) if forms[w] else w

    return {(w, n, found[w], forms[w], counts.get(forms[w]), root(w)) for w, n in counts.items()}


def test_variants_equal_brute_force(spark):
    """Made-up words of few letters, so that many are near, with edits at every place."""
    rng = random.Random(4)
    words = {"aaaaaa", "aaaaaaa", "ababab", "bababa", "babababa", "ÿaaaaa", "zzzzzzzz"}
    while len(words) < 700:
        w = "".join(rng.choices("abß", k=rng.randint(6, 11))) if rng.random() < 0.6 else rng.choice(sorted(words))
        at = rng.randrange(len(w) + 1)
        words.add(rng.choice([w, w[:at] + "é" + w[at:], w[:at] + w[at + 1 :], w[:at] + "a" + w[at + 1 :]]))
    counts = {w: rng.choice([5, 5, 6, 25, 30, 125, 625, 4000]) for w in sorted(words) if len(w) >= 6}
    found = spelling.variants(spark.createDataFrame(list(counts.items()), "word string, n long"))
    assert {(r.word, r.n, r.n_near, r.form, r.form_n, r.root) for r in found.collect()} == expected(counts)


def test_gram_bounds_hold_for_frequent_grams():
    """With every gram frequent, all grow to the greatest length, and near words still share one."""

    class Every(dict):
        __contains__ = lambda self, gram: True

    for word in ("abcdef", "abcdefg", "aaaaaaaaaa"):
        grams = spelling.grams_of(word, Every())
        assert max(len(g) for _, g in grams) == spelling.LETTERS
        assert spelling.affected(grams, len(word)) < len(grams)


def test_word_counts(spark):
    """Made-up texts with capitals, accents, other scripts, nulls and repeated rows."""
    texts = [None, "", "Straße straße STRAßE", "ÉCOLES école-écoles Écoles", "word12words words_wordsy Wordsy", "словарь", "a " * 9000 + "longer", *["wordsy écoles Longer letter"] * 5]
    rows = [(i if i != 4 else None, t, "clash", 1) for i, t in enumerate(texts)]
    for every in (None, 2):
        want = Counter()
        for i, t, *_ in [*rows, rows[-1]]:
            for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""):
                w = re.sub("[A-Z]", lambda m: m[0].lower(), w)
                h = zlib.crc32(f"{'' if i is None else i}:{w}".encode())
                want[w[: h % len(w)] + w[h % len(w) + 1 :] if every and h % every == 0 else w] += 1
        found = spelling.word_counts(spark.createDataFrame([*rows, rows[-1]], SCHEMA), every)
        assert {(r.word, r.n) for r in found.collect()} == {(w, n) for w, n in want.items() if n >= 5 and len(w) >= 6}


def test_no_words(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert spelling.variants(spelling.word_counts(nothing)).collect() == []
