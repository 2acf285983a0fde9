"""Corpus operators against brute force, round trips and held-out labels on small odd tables."""

from __future__ import annotations

import collections
import itertools
import hashlib
import os
import random
import re
import subprocess
import sys
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

import corpus_pipeline
from tillroll.llm import bpe_transducer, domain_scores, exact_dedup, line_dedup, near_dedup, packing, page_archive, quality, toxicity, training_order
from tillroll.llm.tables import saved
from tillroll.llm.word_ids import WordEncoder

SCHEMA = "doc_id long, text string, lang string, source string, row_id string, ids int"


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: edited copies, repeats, nulls, empty and very long ones, odd characters."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefghijklmnop", k=rng.randint(1, 9)))
    base = [" ".join(word() for _ in range(60)) for _ in range(6)]
    texts = [None, "", " \n\t ", "one two", "One  two", "x\x1cy z w   é́ \U0001f600 don't 12345", "a b c d e " * 3000, "same\nlines\nhere\nthen more", "x\nsame\nlines\nhere\ny"]
    for b in base:
        for _ in range(6):
            w = b.split()
            for _ in range(rng.randint(0, 4)):
                w[rng.randrange(len(w))] = word()
            texts.append(" ".join(w).replace(" ", "\n" if rng.random() < 0.2 else " ", 1))
    out = [(i * 3, t, rng.choice(["en", None]), rng.choice(["s", None]), "clash", 1) for i, t in enumerate(texts)]
    return [*out, out[-1], (None, "no id here at all", "en", "s", None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return saved(spark.createDataFrame(rows, SCHEMA), "docs")


@pytest.fixture(scope="module")
def nothing(docs):
    return saved(docs.where("false"), "docs")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_exact_copies(docs, rows, nothing):
    norm = lambda t: re.sub(r"[\x20\x09-\x0D]+", " ", t or "")
    groups = collections.defaultdict(list)
    for r in rows:
        groups[norm(r[1])].append(r[0])
    found = exact_dedup.text_classes(docs).collect()
    assert len(found) == len(rows)
    want = collections.Counter((r[0], min((i for i in groups[norm(r[1])] if i is not None), default=None), len(groups[norm(r[1])]), hashlib.sha256(norm(r[1]).encode()).hexdigest()) for r in rows)
    assert collections.Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found) == want
    assert sum(r.kept for r in found) == len(groups)
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)
    assert exact_dedup.text_classes(nothing).count() == 0


@pytest.mark.parametrize("width", [4, 5])
def test_near_duplicates(docs, rows, width):
    sets = []
    for r in rows:
        w = words(re.sub("[A-Z]", lambda m: m[0].lower(), r[1] or ""))
        sets.append({tuple(w[i : i + width]) for i in range(len(w) - width + 1)} if len(w) >= width else {tuple(w)} if w else set())
    part = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                old, new = part[i], part[j]
                part = [new if p == old else p for p in part]
    least = {p: min((r[0] for r, q in zip(rows, part, strict=True) if q == p and r[0] is not None), default=None) for p in part}
    want = collections.Counter((r[0], len(s), least[p]) for r, s, p in zip(rows, sets, part, strict=True))
    found = near_dedup.near_classes(docs, width).collect()
    assert collections.Counter((r.doc_id, r.n_shingles, r.component_id) for r in found) == want
    assert sum(r.first for r in found) == len(set(part))


def test_signature_bits_of_related_hashes_are_independent():
    """The fifth shingle's hash differs from the others by an odd multiple of 128."""
    rng = np.random.default_rng(4)
    sets = [np.array([(int(h) << 8 | 128 * (k == 4)) << 32 for k, h in enumerate(rng.integers(0, 2**24, 5))], np.uint64) for _ in range(50)]
    bits = [near_dedup._packed(near_dedup.signatures(s, 64 * near_dedup.FINE_WORDS)) for s in (sets, [s[:4] for s in sets])]
    assert np.bitwise_count((bits[0] ^ bits[1]).view(np.uint64)).sum(axis=1).max() <= near_dedup.FINE_BITS


def test_near_duplicates_of_nothing(nothing):
    assert near_dedup.drop_near_copies(nothing).collect() == []


def test_components_of_long_paths(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 101), (102, 101)]
    found = {r.node: r.component for r in near_dedup.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(1, 41)}, 101: 100, 102: 100}


def test_rows_stay_themselves_when_files_are_split_anew(spark, monkeypatch):
    """The first scan has a task for each file, later ones have a single task, as when executors go."""
    texts = [f"{i // 2} some words of a text\nthat has\nlines\n{i // 2}" for i in range(64)]
    docs = saved(spark.createDataFrame([(i, t, f"http://{i}") for i, t in enumerate(texts)], "doc_id long, text string, url string").repartition(8), "docs")
    path, new_folder, tasks = page_archive.layers.work_root(spark, "test"), page_archive.layers.work_root, []

    def split(*args):
        spark.conf.set("spark.sql.files.minPartitionNum", tasks.pop() if tasks else 1)
        return new_folder(*args)

    def after(job):
        tasks[:] = [8]
        out = job(docs)
        split(spark)
        return out.collect()

    monkeypatch.setattr(page_archive.layers, "work_root", split)
    try:
        for drop in (exact_dedup.drop_copies, near_dedup.drop_near_copies):
            assert sorted(r.doc_id for r in after(drop)) == list(range(0, 64, 2))
        assert {r.doc_id for r in after(line_dedup.without_repeats) if r.text == texts[r.doc_id]} == set(range(0, 64, 2))
        tasks[:] = [8]
        page_archive.write_archive(docs.selectExpr("doc_id page_id", "url", "text html"), path)
        assert {r.page_id: bytes(r.payload).decode() for r in page_archive.read_archive(spark, path).collect()} == dict(enumerate(texts))
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")


def test_byte_bpe_equals_the_public_encoder(docs, rows, nothing):
    ranks = bpe_transducer.read_ranks()
    plain = tiktoken.Encoding("plain", pat_str=bpe_transducer.SPLIT, mergeable_ranks=ranks, special_tokens={})
    found = bpe_transducer.decode(bpe_transducer.encode(docs, ranks), ranks).collect()
    want = collections.Counter((r[0], np.array(plain.encode_ordinary(r[1] or ""), "<u4").tobytes(), r[1] or "") for r in rows)
    assert collections.Counter((r.doc_id, bytes(r.ids), r.decoded) for r in found) == want
    assert bpe_transducer.encode(nothing, ranks).count() == 0


def test_byte_bpe_holds_few_rows_at_once():
    texts = [b"a text of five words", b"", "caf\u00e9".encode()] * 400
    batch = pa.RecordBatch.from_pydict({"doc_id": range(1200), "text": texts})
    ranks = bpe_transducer.read_ranks()
    encoded = list(bpe_transducer._encode(ranks)(iter([batch])))
    decoded = list(bpe_transducer._decode(ranks)(iter([pa.Table.from_batches(encoded).combine_chunks().to_batches()[0]])))
    for parts in encoded, decoded:
        assert max(part.num_rows for part in parts) <= bpe_transducer.ROWS
    assert [(r["doc_id"], r["decoded"].encode()) for part in decoded for r in part.to_pylist()] == list(enumerate(texts))


def test_repeated_lines(docs, rows, nothing):
    seen, want = set(), collections.Counter()
    for r in sorted(rows, key=lambda r: (r[0] is None, r[0])):
        lines = (r[1] or "").split("\n")  # no sentence ends in these texts
        even = ["start", *(words(x) for x in lines), "end"]
        gone = set()
        for i in range(len(even)):
            for n in (1, 2, 3):
                w, inside = even[i : i + n], [x for x in even[i : i + n] if isinstance(x, list)]
                if len(w) < n or not any(inside) or n < 3 and (len(inside) < n or sum(map(len, inside)) <= 50):
                    continue
                if str(w) in seen:
                    gone.update(k - 1 for k in range(i, i + n) if 0 < k <= len(lines))
                seen.add(str(w))
        want[r[0], "\n".join(x for i, x in enumerate(lines) if i not in gone)] += 1
    assert collections.Counter((r.doc_id, r.text) for r in line_dedup.without_repeats(docs).collect()) == want
    assert line_dedup.without_repeats(nothing).count() == 0


def test_repeats_within_paragraphs_and_short_texts(spark):
    """Made-up paragraphs between lines that differ."""
    said = lambda name, n: " ".join(f"{name}{i}" for i in range(n)) + "."
    passage, two = " ".join(said(c, 20) for c in "abc"), f"{said('d', 30)} {said('e', 30)}"
    texts = [f"one\n{passage}\ntwo\n{two}\nthree", f"four\n{said('x', 20)} {passage} {said('y', 20)}\nfive", f"six\n{two}\nseven", "short text", "short  text", "short text too"]
    found = {r.doc_id: r.text for r in line_dedup.without_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert found == {0: texts[0], 1: f"four\n{said('x', 20)} {said('y', 20)}\nfive", 2: "six\nseven", 3: "short text", 4: "", 5: "short text too"}


def test_domain_scores_prefer_text_like_the_target(spark, nothing):
    rng = random.Random(1)
    make = lambda letters: " ".join(rng.choice(letters) * 3 for _ in range(50))
    docs = spark.createDataFrame([(i, make("abcd" if i % 2 else "wxyz")) for i in range(60)] + [(60, None), (61, "")], "doc_id long, text string")
    found = {r.doc_id: r.score for r in domain_scores.domain_scores(docs, docs.where("doc_id % 2 = 1 and doc_id < 30")).collect()}
    assert min(found[i] for i in range(1, 60, 2)) > max(found[i] for i in range(0, 60, 2))
    assert found[60] == found[61] == 0
    assert domain_scores.domain_scores(nothing, nothing).count() == 0


def test_domain_scores_count_every_word_and_pair(spark):
    """Made-up texts of 70,000 words, most of them rare, in several blocks."""
    rng = random.Random(2)
    texts = [" ".join(f"w{int(70_000 * rng.random() ** 1.5)}" for _ in range(rng.choice([0, 1, 40, 60]))) for _ in range(6000)] + [" ".join(f"w{i}" for i in range(70_000))]
    models = []
    for part in (texts[::3], texts):
        split = [t.split() for t in part]
        models.append((collections.Counter(w for t in split for w in t) + collections.Counter({None: sum(map(bool, split))}), collections.Counter(p for t in split for p in zip([None, *t], t, strict=False))))
    docs = saved(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2), "docs")
    found = {r.doc_id: (r.target_loss, r.background_loss) for r in domain_scores.domain_scores(docs, docs.where("doc_id % 3 = 0")).collect()}
    assert len(found) == len(texts)
    for i, t in enumerate(texts):
        for (words, pairs), loss in zip(models, found[i], strict=True):
            total = sum(words.values()) - words[None] + 70_000
            want = [-np.log(0.7 * pairs[p, w] / max(1, words[p]) + 0.3 * (words[w] + 1) / total) for p, w in zip([None, *t.split()], t.split(), strict=False)]
            assert loss == pytest.approx(np.mean(want) if want else 0)


def test_permutation_and_shards(spark, docs, rows, nothing):
    for n in (1, 2, 3, 100, 4097):
        assert sorted(training_order.permuted(np.arange(n), n, 7)) == list(range(n))
    path = training_order.layers.work_root(spark, "test")
    training_order.write_shards(docs, path, packing.word_tokenizer(), shard_records=4)
    found = training_order.read_shards(spark, path, shard_records=4).collect()
    places = {r.place: r.doc_ids for r in spark.read.parquet(f"{path}/places").collect()}
    assert sorted(r.place for r in found) == list(range(len(found))) == sorted(places)
    plain = Tokenizer.from_str(packing.word_tokenizer())
    total = sum(len(plain.encode(r[1] or "", add_special_tokens=False).ids) for r in rows)
    assert sum(int((np.frombuffer(r.ids, "<u2") > 0).sum()) for r in found) == total
    assert {r.place for r in training_order.read_shards(spark, path, 2, 4).collect()} == set(range(2, len(found)))
    empty = training_order.layers.work_root(spark, "test")
    training_order.write_shards(nothing, empty, packing.word_tokenizer())
    assert training_order.read_shards(spark, empty).collect() == [] and spark.read.parquet(f"{empty}/places").count() == 0


def test_shards_hold_the_ids_of_the_documents_in_them(spark, docs, rows):
    """Each task's sequences, put back in the order before the permutation, are its documents' ids in a row."""
    path, plain = training_order.layers.work_root(spark, "test"), Tokenizer.from_str(packing.word_tokenizer())
    one = docs.where("doc_id is not null").dropDuplicates(["doc_id"]).coalesce(1).sortWithinPartitions("doc_id")
    training_order.write_shards(one, path, packing.word_tokenizer(), key=9, shard_records=3)
    found = {r.place: np.frombuffer(r.ids, "<u2") for r in training_order.read_shards(spark, path, shard_records=3).collect()}
    texts = {r[0]: r[1] or "" for r in rows if r[0] is not None}
    want = np.concatenate([[*plain.encode(texts[i], add_special_tokens=False).ids, 0] for i in sorted(texts)])
    stream = np.concatenate([found[p] for p in training_order.permuted(np.arange(len(found)), len(found), 9)])
    assert (stream[: len(want)] == want).all() and not stream[len(want) :].any()


def test_toxicity_on_held_out_labels(spark, sf01):
    """Words of three letters skipped or put in still score."""
    found = toxicity.toxicity_scores(spark, sf01).join(spark.read.parquet(f"{sf01}/labels.parquet"), "doc_id").where("held_out").collect()
    right = sum(r.predicted == r.toxic for r in found)
    assert right >= 0.93 * len(found)


def test_toxicity_of_odd_rows(spark, docs, rows):
    model = toxicity.train(["you idiot there", "you are an idiot", "the day is fine", "fine day for all"] * 9, [1, 1, 0, 0] * 9)
    assert toxicity.scored(docs, model).count() == len(rows)
    made_up = [(1, "such an i.d.i.o.t"), (2, "such an i d i o t"), (3, "such a fine day"), (4, None)]
    found = {r.doc_id: r.score for r in toxicity.scored(spark.createDataFrame(made_up, "doc_id long, text string"), model).collect()}
    assert min(found[1], found[2]) > 0.5 > max(found[3], found[4])


def test_page_archive(spark):
    big = "<p>" + "yé" * 600
    pages = [(1, "http://a", big), (5, "http://b\r\nX: y", big), (3, None, big), (4, "u", "short"), (6, "u", "short"), (7, "u", None), (8, "u", "")]
    path = page_archive.layers.work_root(spark, "test")
    page_archive.write_archive(saved(spark.createDataFrame(pages, "page_id long, url string, html string"), "pages"), path)
    found = {r.page_id: r for r in page_archive.read_archive(spark, path).withColumn("record", page_archive.record_bytes()).collect()}
    assert {i: bytes(r.payload).decode() for i, r in found.items()} == {p: h or "" for p, _, h in pages}
    assert {i for i, r in found.items() if "WARC-Type: revisit" in r.header} == {1, 3}
    assert all("WARC-Refers-To: <urn:page:5>" in found[i].header for i in (1, 3))
    for r in found.values():
        head, _, body = bytes(r.record).partition(b"\r\n\r\n")
        assert int(re.search(rb"\nContent-Length: (\d+)", head)[1]) == len(body) - 4
    assert spark.read.parquet(f"{path}/payloads").count() == 3


def test_words_encode_as_the_public_tokenizer_does():
    """Made-up words of all kinds of letters, digits and signs."""
    definition, rng = packing.word_tokenizer(), random.Random(3)
    letters = "abcdefghijklmnopqrstuvwxyz" * 4 + "ABC0123456789'!.-_<|>\x01\x1f" + "".join(map(chr, range(0xA1, 0x250))) + "Σσ\u0301中"
    words = ["".join(rng.choices(letters, k=rng.randint(1, 12))) for _ in range(5000)] + ["<|endoftext|>", "a</w>", "we'll", "x" * 5000]
    public = Tokenizer.from_str(definition)
    public.encode_special_tokens = True
    encoder = WordEncoder(definition, "<u4")
    for word, expected in zip(words, public.encode_batch(words, add_special_tokens=False), strict=True):
        assert np.frombuffer(encoder.encode(word.encode()), "<u4").tolist() == expected.ids, word


def test_packing(docs, rows, nothing):
    plain = Tokenizer.from_str(packing.word_tokenizer())
    want = collections.Counter()
    for r in rows:
        ids = np.array([*plain.encode(r[1] or "", add_special_tokens=False).ids, 0], "<u4")
        want.update((r[0], p, a, len(ids[a : a + 2048]), zlib.crc32(ids[a : a + 2048].tobytes())) for p, a in enumerate(range(0, len(ids), 2048)))
    found = packing.packed(docs, packing.word_tokenizer()).collect()
    assert collections.Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in found) == want
    filled = collections.Counter()
    for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length
    assert max(filled.values()) <= 2048 and len(filled) <= 1 + -(-sum(filled.values()) // 2048)
    assert packing.packed(nothing, packing.word_tokenizer()).count() == 0


def test_quality_statistics(docs, rows, nothing):
    want = collections.Counter()
    for r in rows:
        w, text = words(r[1]), r[1] or ""
        seen = collections.Counter(tuple(w[i : i + 5]) for i in range(len(w) - 4))
        again = {i + k for i in range(len(w) - 4) if seen[tuple(w[i : i + 5])] > 1 for k in range(5)}
        lines = [x for x in text.split("\n") if words(x)]
        want[r[0], len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(again)] += 1
    found = quality.quality_verdicts(docs).collect()
    assert collections.Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in found) == want
    assert all(r.base_failed == (r.n_words < 10 or 5 * r.n_repeat_words > r.n_words) and not (r.kept and r.base_failed) for r in found)
    assert quality.keep_good(docs).columns == docs.columns
    assert quality.quality_verdicts(nothing).count() == 0


def test_quality_cores_are_the_most_compact_ones(spark):
    """Against every choice of nine among twelve documents, three of which are far off."""
    rng, groups = np.random.default_rng(3), {}
    for source in "abcdef":
        x = rng.normal(0, 1, (12, 4)) * [0.2, 0.5, 0.1, 0.3]
        x[rng.choice(12, 3, replace=False)] += rng.normal(0, 3, (3, 4))
        groups[source] = x
    rows = spark.createDataFrame([("en", s, list(map(float, v))) for s, x in groups.items() for v in x], "g_lang string, g_source string, x array<double>")
    found = {r.g_source: r for r in quality.compact_cores(rows).collect()}
    floors = np.diag(np.square(list(quality.FLOORS.values())))
    for source, x in groups.items():
        cores = [x[list(core)] for core in itertools.combinations(range(12), 9)]
        volumes = [np.linalg.slogdet(np.cov(core.T, bias=True) + floors)[1] for core in cores]
        best = int(np.argmin(volumes))
        assert found[source].n == 9 and found[source].volume == pytest.approx(volumes[best])
        assert found[source]["mean"] == pytest.approx(cores[best].mean(axis=0))


def test_quality_of_small_sources_leans_on_their_language(spark):
    """One page of symbols alone in its source is as odd as in a large one. All texts are made up."""
    rng = random.Random(8)
    plain = lambda: " ".join("".join(rng.choices("abcdefgh", k=rng.randint(3, 8))) for _ in range(80))
    rows = [(i, plain(), "en", "large" if i < 250 else f"small {i % 5}") for i in range(280)]
    rows += [(900, plain().replace(" ", "#$% "), "en", "alone"), (901, plain(), "en", "alone too"), (902, plain(), None, None)]
    found = quality.quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    assert {r.doc_id for r in found if not r.kept and not r.base_failed} == {900}


def test_pipeline_keeps_columns(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before = docs.count()
        docs = saved(stage(spark, docs, sf001), "stage")
        assert docs.columns == columns and 0 < docs.count() <= before


def test_toxicity_model_is_the_same_in_every_process():
    """Sets of words have another order under another hash seed. The sentences are made up."""
    code = """
import hashlib, random
from tillroll.llm import toxicity
rng = random.Random(1)
words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(300)]
texts = [" ".join(rng.choices(words, k=12)) + (" you " + rng.choice(["idiot", "moron"]) if i % 3 == 0 else "") for i in range(240)]
table, *rest = toxicity.train(texts, [int(i % 3 == 0) for i in range(240)])
print(hashlib.sha256(table.tobytes()).hexdigest(), rest)
"""
    found = {subprocess.run([sys.executable, "-c", code], env=os.environ | {"PYTHONHASHSEED": seed, "PYTHONPATH": os.pathsep.join(sys.path)}, capture_output=True, text=True, check=True).stdout for seed in "123"}
    assert len(found) == 1 and found != {""}
