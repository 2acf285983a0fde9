"""Toxicity scores from a string kernel that tolerates gaps and inserted characters.

Two words are alike when they share subsequences of three letters, each weighted down by the
letters it skips. A linear support vector machine on Nyström features of that kernel learns,
from sentences of labelled documents, which words make a sentence toxic. The features are
linear in the shared subsequences, so the trained machine folds into one table of weights per
subsequence, and scoring a text needs no comparison with the landmarks.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.tables import text_of
from tillroll.sources.layers import read_table

#: Labelled documents of each class that the machine is fitted on, at most.
TRAINING_DOCUMENTS = 1200
LANDMARKS = 192
#: Letters of a word compared at once, its beginning mark included; longer words slide through.
SPAN = 8
DECAY = 0.7
LETTERS = 32
KNOWN_WORDS = 400_000
BLOCK = 1024
#: Power of a word's frequency that it weighs with in training, and the machine's penalty on weights.
COMMON = 0.5
PENALTY = 1e-5
#: Standard deviations by which toxic sentences have a word more often than thrice its use in clean ones.
TYPICAL = 2.0
TRIPLES = np.array(list(combinations(range(SPAN), 3)))
WEIGHTS = DECAY ** (TRIPLES[:, 2] - TRIPLES[:, 0] + 1)
#: Norm of a window of each length, if no subsequence repeats.
NORMS = np.array([max(1e-9, float(np.sqrt((WEIGHTS[TRIPLES[:, 2] < n] ** 2).sum()))) for n in range(SPAN + 1)])
SPACED = re.compile(r"(?<!\S)(?:\w\s+){3,}\w(?!\S)")


def words_of(text: str) -> list[str]:
    """Words between white space, with single letters in a row also joined to a word."""
    text = text.lower()
    return text.split() + ["".join(m.split()) for m in SPACED.findall(text)]


def windows(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Letter codes of each word's windows (0: none) and the word that each belongs to."""
    marked = "^".join(["", *("".join(filter(str.isalpha, w)) for w in words)])
    points = np.frombuffer(marked.encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
    latin = (points >= 97) & (points <= 122)
    mark = points == 94
    codes = np.where(mark, 31, np.where(latin, points - 96, 27 + points % 4))
    starts = np.flatnonzero(mark)
    ends = np.append(starts[1:], len(codes))
    each = np.maximum(1, ends - starts - SPAN + 1)
    owner = np.repeat(np.arange(len(words)), each)
    at = np.arange(len(owner)) - np.repeat(np.cumsum(each) - each, each) + starts[owner]
    index = at[:, None] + np.arange(SPAN)
    inside = index < ends[owner][:, None]
    return np.where(inside, codes[np.minimum(index, len(codes) - 1)], 0).astype(np.int32), owner


def subsequences(w: np.ndarray) -> np.ndarray:
    """The code of each three-letter subsequence of each window, 0 if it runs past the end."""
    a, b, c = (w[:, TRIPLES[:, k]] for k in range(3))
    return np.where(c > 0, (a * LETTERS + b) * LETTERS + c, 0)


def dot(w: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Kernel expansion of each window over a table of weights per subsequence."""
    out = [(table[subsequences(w[i : i + 2048])] * WEIGHTS.astype(np.float32)).sum(axis=1) for i in range(0, len(w), 2048)]
    return np.concatenate(out) / NORMS[(w > 0).sum(axis=1)] if out else np.zeros(0)


def expanded(w: np.ndarray) -> np.ndarray:
    """Each window's explicit feature vector."""
    out = np.zeros((len(w), LETTERS**3), np.float32)
    codes = subsequences(w)
    np.add.at(out, (np.arange(len(w))[:, None], codes), WEIGHTS.astype(np.float32))
    out[:, 0] = 0
    out /= NORMS[(w > 0).sum(axis=1)][:, None]
    return out


def _fit_svm(x: np.ndarray, y: np.ndarray, weight: np.ndarray, penalty: float = PENALTY) -> np.ndarray:
    """Squared-hinge support vector machine by Newton steps; both classes weigh the same in all."""
    weight = weight * np.where(y > 0, 0.5 / weight[y > 0].sum(), 0.5 / max(1e-9, weight[y < 0].sum()))
    w = np.zeros(x.shape[1] + 1)
    for _ in range(25):
        left, right = penalty * np.eye(len(w)), np.zeros(len(w))
        for at in range(0, len(x), BLOCK):  # few rows at a time, as the driver holds them in full precision
            part = slice(at, at + BLOCK)
            rows = np.hstack([x[part], np.ones((len(x[part]), 1))])
            inside = y[part] * (rows @ w) < 1
            rows = rows[inside]
            weighted = rows * weight[part][inside][:, None]
            left += weighted.T @ rows
            right += weighted.T @ y[part][inside]
        new = np.linalg.solve(left, right)
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


def train(texts: list[str], toxic: list[int], share: float = 0.5) -> tuple[np.ndarray, float, float]:
    """Weights per subsequence and the slope and offset that turn a text's largest into a probability.

    ``share`` is how much of the corpus is toxic: the sample holds both classes alike, and a
    probability that ignored this would flag too many clean texts. With one class only, every score is 0 (nothing toxic) or 1.
    """
    if len(set(toxic)) < 2:
        return np.zeros(LETTERS**3, np.float32), 0.0, 40.0 if toxic and toxic[0] else -40.0
    # A third of the documents only tells how large a margin means toxic.
    part = [sum(map(ord, t[:200])) % 3 for t in texts]
    if min(sum(p > 0 and t == k for p, t in zip(part, toxic, strict=True)) for k in (0, 1)) < 20:
        part = [1] * len(texts)
    table, bias = _fit_words([t for t, p in zip(texts, part, strict=True) if p], [t for t, p in zip(toxic, part, strict=True) if p])
    aside = [i for i, p in enumerate(part) if not p] if 0 in part else range(len(texts))
    best, y = np.array([_largest(texts[i], table) for i in aside]) + bias, np.array([toxic[i] for i in aside])
    slope, offset = 4.0, 0.0
    weight = np.where(y > 0, share / max(1e-9, y.mean()), (1 - share) / max(1e-9, 1 - y.mean()))
    for _ in range(200):  # logistic fit, classes weighing as in the corpus
        p = 1 / (1 + np.exp(-np.clip(slope * best + offset, -30, 30)))
        g = np.array([(weight * (p - y) * best).mean() + 1e-3 * slope, (weight * (p - y)).mean()])
        v = weight * p * (1 - p) + 1e-6
        h = np.array([[(v * best * best).mean() + 1e-3, (v * best).mean()], [(v * best).mean(), v.mean()]])
        slope, offset = np.array([slope, offset]) - np.clip(np.linalg.solve(h, g), -1, 1)
    return table, float(slope), float(offset + slope * bias)


def _largest(text: str, table: np.ndarray) -> float:
    words = words_of(text)
    return float(dot(windows(words)[0], table).max()) if words else 0.0


def _fit_words(texts: list[str], toxic: list[int]) -> tuple[np.ndarray, float]:
    """Weights per subsequence and the bias of the support vector machine."""
    # Sentences carry their document's label; which word of a toxic one is to blame is learned:
    # at first the one most typical of toxic sentences, then the one that the machine rates highest.
    sentences = [(i, sorted(set(map(sys.intern, words_of(s))))) for i, t in enumerate(texts) for s in re.split(r"[.!?\n]+", t) if s.strip()]
    seen = Counter(), Counter()
    spoken: list[set[str]] = [set() for _ in texts]
    for i, s in sentences:
        spoken[i].update(s)
    # Counted over different sentences, so that copies of a document add nothing.
    for k, s in {(toxic[i], tuple(s)) for i, s in sentences}:
        seen[k].update(s)
    rows, owner = windows(words := sorted(seen[0].keys() | seen[1].keys()))
    share = np.zeros((2, len(words)))
    for k in (0, 1):
        share[k] = [seen[k][w] for w in words]
    unique, inverse = np.unique(rows, axis=0, return_inverse=True)
    found = np.stack([np.bincount(inverse, share[k][owner], len(unique)) for k in (0, 1)])
    lean = (found[1] - 3 * found[0]) / np.sqrt(found.sum(axis=0) + 3)
    order = np.argsort(-lean, kind="stable")
    common = np.argsort(-found[0], kind="stable")
    chosen = unique[np.concatenate([order[: LANDMARKS * 3 // 4], common[: LANDMARKS // 4]])]
    basis = expanded(chosen)
    values, vectors = np.linalg.eigh((basis @ basis.T).astype(float))
    root = vectors[:, values > 1e-4] / np.sqrt(values[values > 1e-4])
    project = basis.T @ root.astype(np.float32)  # Nyström map, subsequences to features
    del basis

    def features(w: np.ndarray) -> np.ndarray:
        out = np.zeros((len(w), project.shape[1]), np.float32)
        for i in range(0, len(w), 1024):
            codes = subsequences(w[i : i + 1024])
            for k in range(codes.shape[1]):
                out[i : i + 1024] += project[codes[:, k]] * np.float32(WEIGHTS[k])
        out /= NORMS[(w > 0).sum(axis=1)][:, None]
        return out

    number = {w: i for i, w in enumerate(words)}
    word_score = np.full(len(words), -np.inf)
    np.maximum.at(word_score, owner, lean[inverse])
    clean = np.flatnonzero(found[0] > 0)
    clean = np.union1d(clean[:: max(1, len(clean) // 20_000)], common[:2000][found[0][common[:2000]] > 0])
    # Words that toxic sentences have far more often are to blame whatever else the sentence says.
    typical = (share[1] - 3 * share[0]) / np.sqrt(share.sum(axis=0) + 3)
    blamed = set(np.flatnonzero(typical > TYPICAL).tolist())
    limit = 1.0
    for _ in range(3):
        for i, own in enumerate(spoken):
            mine = {number[w] for w in own} if toxic[i] else set()
            if mine and not mine & blamed:
                # Of words that score alike the first, whatever order the set has in this process.
                top = max(mine, key=lambda k: (word_score[k], -k))
                if word_score[top] > limit and not share[0][top]:
                    blamed.add(top)
        bad = [i for i in range(len(owner)) if owner[i] in blamed and lean[inverse[i]] > 0.5]
        positive = np.unique(inverse[bad]) if bad else order[:10]
        x = features(unique[np.concatenate([positive, clean])])
        # Common words weigh more, as one of them wrongly rated flags many texts.
        weight = np.concatenate([found[1][positive], found[0][clean]]) ** COMMON
        w = _fit_svm(x, np.concatenate([np.ones(len(positive)), -np.ones(len(clean))]), np.maximum(weight, 1))
        table = (project @ w[:-1]).astype(np.float32)
        table[0] = 0
        margin = dot(unique, table) + w[-1]
        word_score[:] = -np.inf
        np.maximum.at(word_score, owner, margin[inverse])
        hard = np.flatnonzero((found[0] > 0) & (margin > -0.5))
        clean, limit = np.union1d(clean, hard), 0.0
    return table, float(w[-1])


def _score(model: tuple[np.ndarray, float, float]):
    table, slope, offset = model

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, float] = {}
        for batch in batches:
            best = []
            for text in batch.column("text").to_pylist():
                words = words_of(text.decode("utf-8", "replace"))
                new = [w for w in set(words) if w not in known]
                if len(known) + len(new) > KNOWN_WORDS:
                    known.clear()
                    new = list(set(words))
                if new:
                    rows, owner = windows(new)
                    top = np.full(len(new), -np.inf)
                    np.maximum.at(top, owner, dot(rows, table))
                    known.update(zip(new, top.tolist(), strict=True))
                best.append(max(map(known.__getitem__, words), default=0.0))
            score = 1 / (1 + np.exp(-np.clip(slope * np.array(best) + offset, -40, 40)))
            others = [c for c in batch.schema.names if c != "text"]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), pa.array(score, pa.float64())], [*others, "score"])

    return run


def held_out(doc_id: str = "doc_id") -> F.Column:
    """A fifth of the ids, never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, float, float]:
    """The model from up to :data:`TRAINING_DOCUMENTS` labelled documents of each class."""
    marked = labels.where(F.col("toxic").isin(0, 1) & ~held_out()).select("doc_id", F.col("toxic").cast("int").alias("toxic")).distinct()
    # Only labels of documents that are here, so that earlier filters don't shrink the sample.
    marked = marked.join(docs.select("doc_id"), "doc_id", "left_semi")
    counts = {r["toxic"]: r["count"] for r in marked.groupBy("toxic").count().collect()}  # two rows
    sample = [marked.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS) for k in (0, 1)]
    chosen = F.broadcast(sample[0].union(sample[1]))  # at most two short rows per training document
    rows = docs.select("doc_id", text_of("text").alias("text")).join(chosen, "doc_id").select("doc_id", "text", "toxic").collect()
    rows.sort(key=lambda r: (r["doc_id"], r["toxic"], r["text"]))
    share = counts.get(1, 0) / max(1, sum(counts.values()))
    return train([r["text"] for r in rows], [r["toxic"] for r in rows], share)


def scored(docs: DataFrame, model: tuple[np.ndarray, float, float]) -> DataFrame:
    """``doc_id, score`` per row, from the text alone; null and empty texts get the lowest score."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_of("text").cast("binary").alias("text")).mapInArrow(_score(model), "doc_id long, score double")


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that score below one half, columns unchanged."""
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")
    rows = docs.select(row, text_of("text").cast("binary").alias("text"))
    schema = rows.drop("text").schema.add("score", "double")
    return rows.mapInArrow(_score(fit(docs, labels)), schema).where("score < 0.5").select("row.*")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from the labelled ones that aren't held out."""
    docs = read_table(spark, folder, "documents")
    rows = scored(docs, fit(docs, read_table(spark, folder, "labels")))
    return rows.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
