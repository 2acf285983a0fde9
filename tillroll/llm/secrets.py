"""Secrets in texts, told apart from copied examples by who owns each value across the corpus.

Patterns find candidate values and their places. Each value is hashed, and its hash is counted
over distinct repositories and owners: a value that many owners have is an example out of some
manual, one that a single owner has and that looks random may well be live. Values themselves
are never stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.tables import saved, text_of
from tillroll.sources.layers import read_table

#: Kinds of candidates in their order, each with its pattern; group 1 is the value.
PATTERNS = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"(AKIA[A-Z0-9]{16,})",
    "hex": r"([0-9a-f]{24,})",
    "opaque": r"([A-Za-z0-9+_-]{20,})",
}
KINDS = list(PATTERNS)
#: Candidates of this kind are secrets only if their owners say so.
UNNAMED = KINDS.index("opaque")
ASSIGNED_LETTERS = 6
#: Owners from which on a value counts as a copied example.
EXAMPLE_OWNERS = 3
#: Words in values that stand for a secret in examples.
PLACEHOLDERS = r"(?i)example|sample|dummy|changeme|placeholder|your_|xxxx"


def _looks_random(value: Column, kind: int) -> Column:
    """Letters and digits with little repetition; unnamed values need more of both, as they have no other sign."""
    varied = F.size(F.array_distinct(F.split(value, ""))) >= (12 if kind == UNNAMED else 6)
    signs = [r"[0-9].*[0-9].*[0-9]", "[a-z]", "[A-Z]"] if kind == UNNAMED else ["[0-9]", "[A-Za-z]"]
    out = varied & ~value.rlike(PLACEHOLDERS)
    for sign in signs:
        out = out & value.rlike(sign)
    return out


def _marks(kind: int, text: str, whole: str) -> Column:
    """The matches of a kind in order: characters since the last one, length and what tells values apart."""
    pattern = PATTERNS[KINDS[kind]]

    def mark(gap: Column, match: Column) -> Column:
        value = F.regexp_extract(match, pattern, 1)
        return F.struct(
            F.lit(kind).alias("kind"),
            F.length(gap).alias("gap"),
            F.length(match).alias("size"),
            (F.length(value) >= ASSIGNED_LETTERS).alias("long"),
            F.sha2(value, 256).alias("value"),
            _looks_random(value, kind).alias("random"),
        )

    # The text between matches has one part more than there are matches; the last is of no use.
    marks = F.filter(F.zip_with(F.split(text, pattern, -1), whole, mark), lambda m: m["size"].isNotNull())
    return F.when(F.size(whole) > 0, marks)


def secret_spans(docs: DataFrame, repository: str = "doc_id", owner: str = "source") -> DataFrame:
    """One row per document: ``doc_id`` and ``spans``, sorted by start and kind.

    A span has ``start, kind, stop`` (code points, the end exclusive; ``kind`` counts from 0 in
    :data:`KINDS`), the SHA-256 ``value``, its ``repositories`` and ``owners`` in the corpus and
    a ``verdict``: ``example``, ``live`` or ``unclear``. Values without a name before them are
    spans only if they are ``live`` and lie outside all other spans. Null texts are empty, and
    all rows without an owner count as one owner's.
    """
    texts = docs.select("doc_id", F.col(repository).cast("string").alias("repository"), F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"), text_of("text").alias("text"))
    texts = texts.withColumns({f"m{k}": F.regexp_extract_all("text", F.lit(p), F.lit(0)) for k, p in enumerate(PATTERNS.values())})
    empty = F.array().cast("array<struct<kind:int,gap:int,size:int,long:boolean,value:string,random:boolean>>")
    marks = F.concat(*(F.coalesce(_marks(k, "text", f"m{k}"), empty) for k in range(len(KINDS))))
    rows = saved(texts.select(F.monotonically_increasing_id().alias("row"), "doc_id", "repository", "owner", marks.alias("marks")), "marks")

    each = rows.select("row", "repository", "owner", F.posexplode("marks").alias("nth", "mark")).select("row", "repository", "owner", "nth", "mark.*")
    stop = F.sum(F.col("gap") + F.col("size")).over(Window.partitionBy("row", "kind").orderBy("nth").rowsBetween(Window.unboundedPreceding, 0)).cast("int")
    each = each.withColumn("stop", stop).withColumn("start", F.col("stop") - F.col("size")).where("long")

    owned = each.groupBy("value").agg(F.count_distinct("repository").alias("repositories"), F.count_distinct("owner").alias("owners"))
    verdict = F.when(F.col("owners") >= EXAMPLE_OWNERS, "example").when((F.col("owners") == 1) & F.col("random"), "live").otherwise("unclear")
    each = each.join(owned, "value").withColumn("verdict", verdict)

    named = F.col("kind") != UNNAMED
    in_text = Window.partitionBy("row").orderBy("start")
    before = F.max(F.when(named, F.col("stop"))).over(in_text.rangeBetween(Window.unboundedPreceding, 0))
    after = F.min(F.when(named, F.col("start"))).over(in_text.rangeBetween(0, Window.unboundedFollowing))
    free = (F.coalesce(before, F.lit(0)) <= F.col("start")) & (F.coalesce(after, F.col("stop")) >= F.col("stop"))
    each = each.withColumn("free", free).where(named | (F.col("free") & (F.col("verdict") == "live")))
    spans = each.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "kind", "stop", "value", "repositories", "owners", "verdict"))).alias("spans"))
    none = F.array().cast(spans.schema["spans"].dataType)
    return rows.select("row", "doc_id").join(spans, "row", "left").select("doc_id", F.coalesce("spans", none).alias("spans"))


def _written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    name = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(name, s["kind"]), s["start"], s["stop"])), ",")


def secrets_found(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets of every document, and how many of them look live or like copied examples."""
    spans = F.col("spans")

    def number(field: str, value: int | str) -> Column:
        return F.size(F.filter(spans, lambda s: s[field] == value)).cast("long")

    return secret_spans(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(number("kind", k).alias(f"n_{KINDS[k]}") for k in range(UNNAMED)),
        F.sha2(_written(F.filter(spans, lambda s: s["kind"] != UNNAMED)), 256).alias("base_sha256"),
        _written(spans).alias("spans"),
        number("verdict", "live").alias("n_live"),
        number("verdict", "example").alias("n_examples"),
    )
