"""Secret scans against Python's own regular expressions. All secrets here are made up."""

from __future__ import annotations

import hashlib
import random
import re

from tillroll.llm import secrets

SCHEMA = "doc_id long, text string, source string, value string, row int"
ASSIGNED = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
#: Looks random, without a name before it.
OPAQUE = "Qw8eR7tY5uI3oP1aS9dF2gH"


def named_spans(text: str | None) -> list[str]:
    text = text or ""
    found = [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if len(m[1]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [f"{secrets.KINDS[kind]}:{start}:{stop}" for start, kind, stop in sorted(found)]


def written(spans, kinds) -> list[str]:
    return [f"{secrets.KINDS[s.kind]}:{s.start}:{s.stop}" for s in spans if s.kind in kinds]


def test_named_spans_equal_python(spark):
    rng = random.Random(1)
    parts = ["token", "TOKEN=", "secret", "\U0001f600", "é", "=", ": ", '"', "'", " ", "apikey", "api_key", "Password", "AKIA", "AKIA" + "Z9" * 9, "0123456789abcdef" * 2, "abc", "abcdefg", "\n", OPAQUE, "-"]
    rows = [(i, "".join(rng.choices(parts, k=rng.randint(0, 14))), f"s{i % 5}", "clash", 1) for i in range(1500)]
    rows += [(None, None, None, None, None), (-1, "", "s", "", 1), (-2, "x " * 200_000 + "token = abcdefgh", "s", "", 1), rows[5], rows[5]]
    found = secrets.secret_spans(spark.createDataFrame(rows, SCHEMA)).collect()
    want = sorted(str((r[0], named_spans(r[1]))) for r in rows)
    assert sorted(str((r.doc_id, written(r.spans, (0, 1, 2)))) for r in found) == want


def test_owners_tell_examples_from_live_values(spark):
    shared, own, other = "k3y0fTheManual", "hunter7secret9", "0f1e2d3c4b5a69788796a5b4c3d2e1f0"
    rows = [(i, f"password = {shared}", f"owner{i}", "", 1) for i in range(3)]
    rows += [(3, f"password = {own}", "owner0", "", 1), (4, f"again {own} password={own}", "owner0", "", 1)]
    rows += [(5, f"token: {other}", "owner1", "", 1), (6, f"token: {other}", None, "", 1), (7, "token = YOUR_TOKEN_1", "owner1", "", 1)]
    found = {r.doc_id: {(s.verdict, s.owners, s.repositories) for s in r.spans} for r in secrets.secret_spans(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found[0] == found[1] == found[2] == {("example", 3, 3)}
    assert found[3] == found[4] == {("live", 1, 2)}
    assert found[5] == found[6] == {("unclear", 2, 2)}
    assert found[7] == {("unclear", 1, 1)}


def test_unnamed_values_count_only_with_one_owner(spark):
    copied = OPAQUE[::-1]
    rows = [(1, f"see {OPAQUE} here", "a", "", 1), (2, f"see {copied}", "a", "", 1), (3, f"see {copied}", "b", "", 1), (4, f"token={OPAQUE}", "a", "", 1)]
    found = {r.doc_id: written(r.spans, range(4)) for r in secrets.secret_spans(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {1: ["opaque:4:27"], 2: [], 3: [], 4: ["assign:0:29"]}


def test_digests_of_documents(spark, sf001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    found = secrets.secrets_found(spark, sf001).collect()
    assert len(found) == len(texts)
    for r in found:
        spans = named_spans(texts[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(s.startswith(k) for s in spans) for k in secrets.KINDS[:3]]
        assert set(filter(None, r.spans.split(","))) >= set(spans)


def test_no_documents(spark):
    assert secrets.secret_spans(spark.createDataFrame([], SCHEMA)).collect() == []
