"""Rejects documents whose text statistics are outliers for their language and source.

Statistics are counted per text with built-in expressions. For each language and source, the
minimum covariance determinant estimate gives the centre and spread of the most compact three
quarters of its documents; documents far from it in Mahalanobis distance are rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.tables import SPACE, saved, text_of
from tillroll.sources.layers import read_table

STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SYMBOLS = "#*$%&|<>"
WINDOW = 5

#: Share of a group's documents that the estimate rests on.
CORE = 0.75
#: Starts for each group, the concentration steps that all of them take, and those of the best one.
STARTS, FIRST_STEPS, LAST_STEPS = 4, 2, 3
#: Documents of the whole language that each source's estimate counts besides its own.
SHARED_ROWS = 200
#: Source that stands for all sources of a language.
ANY_SOURCE = "\0"
GROUP = ["g_lang", "g_source"]
#: Smallest spread of each feature, since most texts have no symbols or repeats at all.
FLOORS = {"word_length": 0.08, "symbols": 0.15, "repeats": 0.15, "dup_lines": 0.15}
#: Median of the chi-squared distribution with four degrees of freedom.
CHI2_MEDIAN = 3.357
#: Squared distance beyond which a document is rejected.
CUTOFF = 60.0


def _covered(starts: Column) -> Column:
    """Words under windows that begin at the sorted positions."""
    return F.aggregate(F.transform(starts, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - p, F.lit(WINDOW)))), F.lit(0), lambda a, x: a + x)


def with_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with a struct column ``__stats`` of counts over each whole text (null: no words).

    Characters in words, symbol characters, lines equal to an earlier line with a word, and
    words inside five-word windows that occur at least twice in the text.
    """
    text = text_of(text_col)
    lines = F.transform(F.filter(F.split(text, "\n"), lambda x: F.length(F.translate(x, " \t\x0b\x0c\r", "")) > 0), lambda x: F.xxhash64(x))
    step = docs.withColumns({
        "__words": F.transform(F.array_remove(F.split(text, SPACE), ""), lambda w: F.xxhash64(w)),
        "__lines": lines,
        "__chars": F.length(F.translate(text, " \t\n\x0b\x0c\r", "")),
        "__symbols": F.length(text) - F.length(F.translate(text, SYMBOLS, "")),
    })
    w = F.col("__words")
    window = lambda x, i: F.xxhash64(x, *(F.get(w, i + k) for k in range(1, WINDOW)))
    step = step.withColumn("__windows", F.slice(F.transform(w, window), F.lit(1), F.greatest(F.size(w) - (WINDOW - 1), F.lit(0))))
    v = F.col("__windows")
    step = step.withColumn("__sorted", F.when(F.size(F.array_distinct(v)) < F.size(v), F.array_sort(F.transform(v, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    s = F.col("__sorted")
    twice = F.filter(s, lambda x, i: F.coalesce(F.get(s, i - 1)["h"] == x["h"], F.lit(False)) | F.coalesce(F.get(s, i + 1)["h"] == x["h"], F.lit(False)))
    step = step.withColumn("__starts", F.array_sort(F.transform(twice, lambda x: x["i"])))
    stats = F.struct(
        F.size("__words").cast("long").alias("n_words"),
        F.col("__chars").cast("long").alias("word_chars"),
        F.col("__symbols").cast("long").alias("n_symbols"),
        (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(_covered(F.col("__starts")), F.lit(0)).cast("long").alias("n_repeat_words"),
    )
    return step.withColumn("__stats", stats).drop("__words", "__lines", "__chars", "__symbols", "__windows", "__sorted", "__starts")


def base_failed(s: Column) -> Column:
    """Fewer than ten words, or over a fifth of the words in repeated windows."""
    return (s["n_words"] < 10) | (100 * s["n_repeat_words"] > 20 * s["n_words"])


def features(s: Column) -> list[Column]:
    """Log-scaled rates, so that long and short texts compare."""
    words = F.greatest(s["n_words"], F.lit(1)).cast("double")
    damped = words + 20
    return [F.log1p(s["word_chars"] / words), F.log1p(10 * s["n_symbols"] / damped), F.log1p(10 * s["n_repeat_words"] / damped), F.log1p(100 * s["n_dup_lines"] / damped)]


def _distance(x: list[Column], mean: Column, root: Column) -> Column:
    """Squared Mahalanobis distance, by forward substitution with the Cholesky factor."""
    total, z = F.lit(0.0), []
    for i in range(len(x)):
        zi = x[i] - mean[i]
        for j in range(i):
            zi = zi - root[i * len(x) + j] * z[j]
        z.append(zi / root[i * len(x) + i])
        total = total + z[i] * z[i]
    return total


def _with_root(groups: DataFrame) -> DataFrame:
    """Adds ``root``, the lower factor of ``cov`` row by row, and ``volume``, the log of its determinant."""
    d = len(FLOORS)
    cell = lambda i, j: F.col(f"__l{i}{j}")
    for i in range(d):
        for j in range(i + 1):
            left = F.col("cov")[i * d + j]
            for k in range(j):
                left = left - cell(i, k) * cell(j, k)
            groups = groups.withColumn(f"__l{i}{j}", F.sqrt(F.greatest(left, F.lit(1e-9))) if i == j else left / cell(j, j))
    root = F.array(*(cell(i, j) if j <= i else F.lit(0.0) for i in range(d) for j in range(d)))
    volume = sum((2 * F.log(cell(i, i)) for i in range(d)), F.lit(0.0))
    return groups.withColumns({"root": root, "volume": volume}).drop(*(f"__l{i}{j}" for i in range(d) for j in range(i + 1)))


def _distances(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Every row's distance ``d2`` from each estimate of its group."""
    return rows.join(groups, GROUP).withColumn("d2", _distance([F.col("x")[i] for i in range(len(FLOORS))], F.col("mean"), F.col("root")))


def _starts(rows: DataFrame) -> DataFrame:
    """Where the search begins in each group: its medians and some of its documents, with small spreads."""
    d, floors = len(FLOORS), list(FLOORS.values())
    medians = F.array(*(F.percentile_approx(F.col("x")[i], 0.5) for i in range(d)))
    picked = [F.min_by("x", F.xxhash64("x", F.lit(k))) for k in range(1, STARTS)]
    found = rows.groupBy(*GROUP).agg(F.array(medians, *picked).alias("means"))
    cov = F.array(*(F.lit((3 * floors[i]) ** 2 if i == j else 0.0) for i in range(d) for j in range(d)))
    return _with_root(found.select(*GROUP, F.posexplode("means").alias("start", "mean")).withColumn("cov", cov))


def _concentrated(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """The next estimates: mean and covariance of the :data:`CORE` of each group nearest to the last one.

    Both passes read the rows where they lie; only sums and quantile summaries are shuffled.
    """
    d, x, floors = len(FLOORS), F.col("x"), list(FLOORS.values())
    cuts = _distances(rows, groups).groupBy(*GROUP, "start").agg(F.percentile_approx("d2", CORE).alias("cut"))
    core = _distances(rows, saved(groups.join(cuts, [*GROUP, "start"]), "cuts")).where("d2 <= cut")
    sums = [F.avg(x[i]).alias(f"m{i}") for i in range(d)] + [F.covar_pop(x[i], x[j]).alias(f"c{i}{j}") for i in range(d) for j in range(i + 1)]
    cov = F.array(*(F.col(f"c{max(i, j)}{min(i, j)}") + (floors[i] ** 2 if i == j else 0.0) for i in range(d) for j in range(d)))
    found = core.groupBy(*GROUP, "start").agg(F.count("*").alias("n"), *sums)
    return saved(_with_root(found.select(*GROUP, "start", "n", F.array(*(F.col(f"m{i}") for i in range(d))).alias("mean"), cov.alias("cov"))), "groups")


def compact_cores(rows: DataFrame) -> DataFrame:
    """The minimum covariance determinant estimate of each group: ``n, mean, cov, root, volume``.

    ``rows`` holds ``g_lang, g_source`` and the features ``x``. All starts take a few
    concentration steps, and the one with the smallest determinant takes the rest.
    """
    groups = saved(_starts(rows), "groups")
    for _ in range(FIRST_STEPS):
        groups = _concentrated(rows, groups)
    best = groups.groupBy(*GROUP).agg(F.min_by(F.struct(*(c for c in groups.columns if c not in GROUP)), F.struct("volume", "start")).alias("best"))
    groups = saved(best.select(*GROUP, "best.*"), "groups")
    for _ in range(LAST_STEPS):
        groups = _concentrated(rows, groups)
    return groups


def _blended(groups: DataFrame) -> DataFrame:
    """Each source's estimate with :data:`SHARED_ROWS` documents of its language added to its own."""
    d = len(FLOORS)
    language = groups.where(F.col("g_source") == ANY_SOURCE).select("g_lang", F.col("mean").alias("mean_l"), F.col("cov").alias("cov_l"))
    own = F.col("n") / (F.col("n") + SHARED_ROWS)
    both = lambda name, i: own * F.col(name)[i] + (1 - own) * F.col(f"{name}_l")[i]
    apart = lambda i: F.col("mean")[i] - F.col("mean_l")[i]
    mean = F.array(*(both("mean", i) for i in range(d)))
    cov = F.array(*(both("cov", i * d + j) + own * (1 - own) * apart(i) * apart(j) for i in range(d) for j in range(d)))
    return _with_root(groups.join(language, "g_lang").select(*GROUP, "n", mean.alias("mean"), cov.alias("cov")))


def fit_groups(stats: DataFrame) -> DataFrame:
    """Centre and spread per language and source from rows of ``lang, source, stats``.

    A source with few documents leans on its language, less so with each document it has, so
    every group that has a document passing the base rules gets an estimate of its own.
    """
    source = F.explode(F.array(F.coalesce("source", F.lit("")), F.lit(ANY_SOURCE))).alias("g_source")
    rows = stats.where(~base_failed(F.col("stats"))).select(F.coalesce("lang", F.lit("")).alias("g_lang"), source, F.array(*features(F.col("stats"))).alias("x"))
    rows = saved(rows, "features")
    groups = saved(_blended(compact_cores(rows)), "groups")
    # The core's covariance is too small for the whole group: scale by the median distance.
    scale = _distances(rows, groups).groupBy(*GROUP, "n").agg(F.greatest(F.percentile_approx("d2", 0.5) / CHI2_MEDIAN, F.lit(1.0)).alias("scale"))
    scale = saved(scale, "scale")
    language = scale.where(F.col("g_source") == ANY_SOURCE).select("g_lang", F.col("scale").alias("scale_l"))
    blended = (F.col("n") * F.col("scale") + SHARED_ROWS * F.col("scale_l")) / (F.col("n") + SHARED_ROWS)
    scale = scale.join(language, "g_lang").select(*GROUP, blended.alias("scale"))
    return saved(groups.join(scale, GROUP).select(*GROUP, "mean", "root", "scale"), "groups")


def judged(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """``rows`` (with ``__stats``, ``lang``, ``source``) plus ``__kept`` and ``__distance``.

    Rows that fail the base rules are rejected. ``__distance`` is null where all of a group fail.
    """
    g = groups.select(F.col("g_lang").alias("__gl"), F.col("g_source").alias("__gs"), F.struct("mean", "root", "scale").alias("__g"))
    lang, source = F.coalesce("lang", F.lit("")), F.coalesce("source", F.lit(""))
    rows = rows.join(g, (lang == F.col("__gl")) & (source == F.col("__gs")), "left")
    group = F.col("__g")
    rows = rows.withColumn("__distance", _distance(features(F.col("__stats")), group["mean"], group["root"]) / group["scale"])
    kept = ~base_failed(F.col("__stats")) & F.coalesce(F.col("__distance") <= CUTOFF, F.lit(True))
    return rows.withColumn("__kept", kept).drop("__gl", "__gs", "__g")


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """Counts, ``base_failed``, ``kept`` and ``distance`` for each row of ``docs``.

    Null and empty texts have no words and fail; null languages and sources are groups of
    their own; repeated rows get equal verdicts; an empty table gives an empty result.
    """
    stats = saved(with_statistics(docs.select("doc_id", "text", "lang", "source")).drop("text"), "statistics")
    groups = fit_groups(stats.select("lang", "source", F.col("__stats").alias("stats")))
    return judged(stats, groups).select(
        "doc_id", "__stats.*", base_failed(F.col("__stats")).alias("base_failed"), F.col("__kept").alias("kept"), F.col("__distance").alias("distance")
    )


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, columns unchanged."""
    rows = saved(with_statistics(docs), "statistics")  # counted once, for the estimate and the verdict
    groups = fit_groups(rows.select("lang", "source", F.col("__stats").alias("stats")))
    return judged(rows, groups).where("__kept").select(*(F.col(f"`{c}`") for c in docs.columns))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics and the verdict on every document."""
    return quality_verdicts(read_table(spark, folder, "documents"))
