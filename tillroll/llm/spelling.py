"""Spelling variants: words of a corpus that differ by one letter, grouped under their usual form.

Words are compared through variable-length grams. A gram starts at every letter and grows until
it is rare among the words; the dictionary holds only the grams that are too frequent to stop at.
One edit touches the grams that cover one letter, so each word has its own bound on the grams
that it can lose, and two near words share one of the rarest grams of both, one more than the
bound. Only the lists of those grams are merged, and each pair found is then verified.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.tables import saved, text_of
from tillroll.sources.layers import read_table

#: Fewest letters of a word. No gram is longer, so two near words always share one.
LETTERS = 6
SHORTEST_GRAM = 2
#: Frequent grams of one length, at most: a gram is frequent above this part of all grams.
FREQUENT_GRAMS = 50_000
#: Fewest times that a word occurs in the corpus.
OCCURRENCES = 5
#: A usual form occurs at least this many times as often as its variant.
DOMINANCE = 5
TYPO_EVERY = 199
#: Marks of a word's beginning and end, which no word holds.
BEGIN, END = "^", "$"
_SMALL, _CAPITAL = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def word_counts(docs: DataFrame, typo_every: int | None = None) -> DataFrame:
    """``word, n`` for each word of at least :data:`LETTERS` letters and :data:`OCCURRENCES` occurrences.

    Words are runs of Latin letters with A-Z lower-cased; null texts have none. With
    ``typo_every``, that share of the document's distinct words loses a letter, chosen by a
    hash of ``doc_id`` and word, as a check of what the grouping finds; a null ``doc_id``
    hashes as an empty one.
    """
    text = F.translate(text_of("text"), _CAPITAL, _SMALL)
    runs = F.regexp_extract_all(text, F.lit(f"[A-Za-zÀ-ÿ]{{{LETTERS},}}"), F.lit(0))
    words = docs.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("doc_id"), F.explode(runs).alias("word"))
    if typo_every:
        word, code = F.col("word"), F.crc32(F.concat_ws(":", "doc_id", "word").cast("binary"))
        at = (code % F.length(word)).cast("int")
        shorter = F.concat(F.substring(word, F.lit(1), at), F.substring(word, at + 2, F.length(word)))
        words = words.select(F.when(code % typo_every == 0, shorter).otherwise(word).alias("word"))
    counts = words.groupBy("word").agg(F.count("*").alias("n"))
    return counts.where((F.col("n") >= OCCURRENCES) & (F.length("word") >= LETTERS))


def frequent_grams(words: DataFrame) -> dict[str, int]:
    """The gram dictionary: grams above ``1 / FREQUENT_GRAMS`` of all those of their length, with their count.

    So it holds fewer than :data:`FREQUENT_GRAMS` grams of each length, whatever the number of words.
    """
    marked = words.select(F.concat(F.lit(BEGIN), "word", F.lit(END)).alias("w"))
    grams = F.flatten(
        F.transform(
            F.sequence(F.lit(1), F.length("w") - 1),
            lambda at: F.transform(
                F.sequence(F.lit(SHORTEST_GRAM), F.least(F.lit(LETTERS), F.length("w") - at + 1)), lambda size: F.substring(F.col("w"), at, size)
            ),
        )
    )
    total = words.agg(F.sum(F.length("word") + 1)).first()[0] or 0
    counts = marked.select(F.explode(grams).alias("gram")).groupBy("gram").count()
    return {r["gram"]: r["count"] for r in counts.where(F.col("count") > 1 + total // FREQUENT_GRAMS).collect()}


def grams_of(word: str, frequent: dict[str, int]) -> list[tuple[int, str]]:
    """Place and text of the gram at each letter: the shortest that isn't frequent, if there is one.

    A gram depends on its own letters only, so an edit elsewhere leaves it as it is.
    """
    marked = f"{BEGIN}{word}{END}"
    found = []
    for at in range(len(marked) - 1):
        size = SHORTEST_GRAM
        while size < LETTERS and at + size < len(marked) and marked[at : at + size] in frequent:
            size += 1
        found.append((at, marked[at : at + size]))
    return found


def affected(grams: list[tuple[int, str]], letters: int) -> int:
    """The most grams that one inserted, deleted or replaced letter can change."""
    cover = [0] * (letters + 2)
    for at, gram in grams:
        for i in range(at, at + len(gram)):
            cover[i] += 1
    return max(cover[1:-1])


def _rarest(frequent: dict[str, int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, place, gram = [], [], []
            for i, word in enumerate(batch.column("word").to_pylist()):
                grams = grams_of(word, frequent)
                grams.sort(key=lambda g: (frequent.get(g[1], 0), g[1], g[0]))
                for at, text in grams[: affected(grams, len(word)) + 1]:
                    row.append(i)
                    place.append(at)
                    gram.append(text)
            each = batch.take(pa.array(row, pa.int64()))
            yield pa.RecordBatch.from_arrays([*each.columns, pa.array(place, pa.int32()), pa.array(gram, pa.string())], ["word", "n", "place", "gram"])

    return run


def near_words(words: DataFrame) -> DataFrame:
    """``a, n_a, b, n_b`` for each two of the ``words`` (``word, n``) with one letter between them, once."""
    lists = saved(words.select("word", "n").mapInArrow(_rarest(frequent_grams(words)), "word string, n long, place int, gram string"), "grams")
    lists = lists.withColumn("letters", F.length("word"))
    # A shared gram stands at the same place, or one further on in a word that is one letter longer.
    key = ["gram", "letters", "place"]
    longer = [F.struct((F.col("letters") - shorter).alias("letters"), (F.col("place") - moved).alias("place")) for shorter, moved in ((0, 0), (1, 0), (1, 1))]
    others = lists.select(F.col("word").alias("b"), F.col("n").alias("n_b"), "gram", F.explode(F.array(*longer)).alias("at")).select("b", "n_b", "gram", "at.*")
    pairs = lists.select(F.col("word").alias("a"), F.col("n").alias("n_a"), *key).join(others, key)
    one_each = (F.length("a") < F.length("b")) | (F.col("a") < F.col("b"))
    return pairs.where(one_each & (F.levenshtein("a", "b", 1) == 1)).select("a", "n_a", "b", "n_b").distinct()


def variants(words: DataFrame) -> DataFrame:
    """Each of the ``words`` (``word, n``) with its usual form and the root of its chain of forms.

    Returns ``word, n, n_near, form, form_n, root``. The form is the near word with the most
    occurrences (of equal ones the first in code-point order) if it has :data:`DOMINANCE` times
    those of the word, else null. No words give no rows.
    """
    words = saved(words, "words")
    pairs = saved(near_words(words), "pairs")
    both = pairs.union(pairs.select("b", "n_b", "a", "n_a"))
    best = F.min(F.struct((-F.col("n_b")).alias("less"), F.col("b").alias("word")))
    near = both.groupBy(F.col("a").alias("word")).agg(F.count("*").alias("n_near"), best.alias("best"))
    usual = -F.col("best.less") >= DOMINANCE * F.col("n")
    found = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("best.word")).alias("form"), F.when(usual, -F.col("best.less")).alias("form_n")
    )
    found = saved(found, "forms")
    return found.join(_roots(found), "word", "left").withColumn("root", F.coalesce("root", "word"))


def _roots(found: DataFrame) -> DataFrame:
    """``word, root`` of the words with a form. Each step doubles the part of the chains that is followed."""
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = saved(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if roots.where("moved").isEmpty():
            return roots.select("word", "root")
        roots = roots.select("word", "root")


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """The words of all documents, some with a letter taken out, with their usual forms."""
    return variants(word_counts(read_table(spark, folder, "documents"), TYPO_EVERY)).select("word", "form", "root", "n", "n_near", "form_n")
