"""Near duplicates, repeated lines, fingerprints and nearest vectors against brute force."""

from __future__ import annotations

import hashlib
import random
import re
import tracemalloc
from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from hirelake.llm import fingerprints, line_dedup, shingle_join, stages, top_k
from tests.llm.conftest import words
from tests.test_plans import plan_text


def _groups(rows: list) -> dict:
    """The smallest linked id of every document, by comparing all pairs."""
    sets = []
    for _, text in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))} if found else set())
    group = [number for number, _ in rows]
    for _ in rows:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    return {(number, len(s), g) for (number, _), s, g in zip(rows, sets, group)}


def test_near_duplicates(spark, corpus, checkpoint):
    docs = corpus.where("doc_id IS NOT NULL")
    want = _groups([(r.doc_id, r.text) for r in docs.collect()])
    assert {tuple(r) for r in shingle_join.near_duplicates(spark, docs, checkpoint).collect()} == want
    assert shingle_join.near_duplicates(spark, docs.limit(0), checkpoint).count() == 0


def test_repeated_lines(corpus, store):
    docs = corpus.where("doc_id IS NOT NULL")
    lines = sorted({(r.doc_id, i, frozenset(line.lower().split())) for r in docs.collect()
                    for i, line in enumerate((r.text or "").split("\n"))}, key=lambda x: x[:2])
    lines = [line for line in lines if line[2]]
    want = {b[:2] for i, b in enumerate(lines) for a in lines[:i] if 4 * len(a[2] & b[2]) >= 3 * len(a[2] | b[2])}
    assert want and {tuple(r) for r in line_dedup.repeated_lines(docs, store).collect()} == want
    cleaned = line_dedup.without_repeated_lines(docs, store)
    assert cleaned.columns == docs.columns and cleaned.count() == docs.count()
    assert {r.text for r in cleaned.where("doc_id = 1").collect()} == {""}


def test_short_lines_repeat(spark, store):
    """The last two words are made up so that the upper halves of their hashes are equal."""
    lines = ["Read more", "read MORE", "read less", "ha " * 9, "ha ha", "a b c d", "c b a", "a b", "", " ", "", "word83217", "word199913"]
    docs = spark.createDataFrame([*enumerate(lines), (50, "\n".join(lines))], "doc_id long, text string").repartition(5)
    found = {tuple(r) for r in line_dedup.repeated_lines(docs, store).collect()}
    assert found == {(1, 0), (4, 0), (6, 0), *((50, i) for i, line in enumerate(lines) if line.strip())}


def test_lines_look_beyond_their_first_candidates(spark, store):
    """Variants of one line, made up so that neighbours often differ too much to match."""
    pick = random.Random(4)
    line = words(1, 14)
    rows = [(i, " ".join(pick.choice(("other", "words", w)) if pick.random() < 0.12 else w for w in line)) for i in range(60)]
    sets = [frozenset(text.split()) for _, text in rows]
    want = {(i, 0) for i, b in enumerate(sets) if any(4 * len(a & b) >= 3 * len(a | b) for a in sets[:i])}
    docs = spark.createDataFrame([*rows, rows[0]], "doc_id long, text string")  # a repeated row is no earlier line
    assert len(want) < 59
    for limits in ({}, {"reach": 1}):
        assert {tuple(r) for r in line_dedup.repeated_lines(docs, store, **limits).collect()} == want


def test_fingerprints_tell_edited_copies_from_other_texts(spark, corpus):
    docs = corpus.where("doc_id IS NOT NULL")
    found = {r.doc_id: r for r in fingerprints.compare_edited(spark, docs).collect()}
    assert found[0].fingerprint == found[1].fingerprint and found[0].near_next == 1.0
    assert found[3].fingerprint == "" and found[12].near_edited > 0.5 > found[12].near_next
    assert fingerprints.compare_edited(spark, docs.limit(0)).count() == 0


def test_edited_copies_take_their_end_from_the_next_document(spark, corpus):
    docs = corpus.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    texts = [r.text or "" for r in docs.orderBy("doc_id").collect()]
    want = {}
    for i, text in enumerate(texts):
        following, cut = texts[(i + 1) % len(texts)], len(text) // 4
        edited = text[:len(text) - cut] + following[:cut]
        a, b, c = map(fingerprints.fingerprint, (text, edited, following))
        want[i] = (len(text), hashlib.sha256(edited.encode()).hexdigest(), fingerprints.likeness(a, b), fingerprints.likeness(a, c))
    for parts in (1, 4):
        found = fingerprints.compare_edited(spark, docs.repartition(parts)).collect()
        assert {r.doc_id: (r.n_chars, r.edited_sha256, r.near_edited, r.near_next) for r in found} == want
        assert len(found) == len(want)


def test_fingerprints_of_near_copies_of_any_length():
    text = " ".join(words(5, 200))
    for size in range(40, 300):
        a, b, other = (fingerprints.fingerprint(x) for x in (text[:size], text[:size + size // 8], text[-size:]))
        assert fingerprints.likeness(a, b) > 0.5 > fingerprints.likeness(a, other), size


def test_nearest_vectors(spark):
    normal = np.random.default_rng(0).normal
    vectors = {i: [float(x) for x in normal(size=8).round(1)] for i in range(300)}
    vectors |= {i: vectors[7] for i in range(300, 340)}  # ties
    rows = [*vectors.items(), (900, None), (1000, [float("nan")] * 8), (None, [1.0] * 8)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    whole = {i: np.floor(np.array(v, "f4").astype(float) * 1024).astype(int) for i, v in vectors.items()}
    want = set()
    for q in range(0, 340, 100):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:10]
        want |= {(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    assert {tuple(r) for r in top_k.top_k(spark, frame.where("vec_id % 100 = 0"), frame).collect()} == want


def test_vectors_meet_by_shuffle(spark):
    """The copies of the queries are many times the queries; a broadcast would gather them on the driver."""
    frame = spark.createDataFrame([(i, [float(i)] * 4) for i in range(20)], "vec_id long, embedding array<float>")
    plan = plan_text(top_k.top_k(spark, frame.where("vec_id % 10 = 0"), frame))
    assert "SortMergeJoin [dim" in plan and "BroadcastHashJoin [dim" not in plan


def test_vectors_of_any_size_are_scored_exactly(spark):
    """Numbers of two, four and eight bytes, up to the ends of their ranges."""
    whole = {i: [x, 1 - x, 3] for i, x in enumerate((5, -32767, 32768, -32769, 2 ** 31 - 1, -(2 ** 31), 2 ** 40))}
    frame = spark.createDataFrame([(i, [x / 1024 for x in v]) for i, v in whole.items()], "vec_id long, embedding array<double>")
    for some in ((0, 1), (0, 1, 2, 3), (0, 1, 2, 3, 4), tuple(whole)):
        scores = {(q, c): max(-(2 ** 63), min(2 ** 63 - 1, sum(a * b for a, b in zip(whole[q], whole[c])))) for q in some for c in some if q != c}
        rows = frame.where(frame.vec_id.isin(*some))
        assert {(r.query_id, r.vec_id): r.score for r in top_k.top_k(spark, rows, rows).collect()} == scores


def test_one_document_of_each_group_stays(spark, corpus):
    kept = {r.doc_id for r in stages.without_near_duplicates(spark, corpus.where("doc_id IS NOT NULL"), "").collect()}
    assert 0 in kept and not {1, 2, 7} & kept and {3, 4, 5, 6} <= kept


def test_similar_sets_of_unequal_size_share_enough_blocks():
    """A set holding three quarters of another's shingles is similar to it, and no more."""
    common = np.zeros(1 << shingle_join.COMMON_BITS, np.int64)
    for seed in range(200):
        pick = np.random.default_rng(seed)
        large = np.unique(pick.integers(0, 1 << 63, (128, 400, 1024)[seed % 3], np.uint64) * np.uint64(2))
        small = np.sort(pick.permutation(large)[:-(-3 * len(large) // 4)])
        shared = len(np.intersect1d(*(shingle_join.joined_blocks(found, common) for found in (large, small))))
        assert shared >= max(shingle_join.least_shared(len(large)), shingle_join.least_shared(len(small)))


def test_sets_join_by_a_third_of_their_shingles_at_most():
    """What is shuffled for a document stays small, whatever its size."""
    common = np.zeros(1 << shingle_join.COMMON_BITS, np.int64)
    for size in (64, 100, 250, 400, 1000):
        found = np.unique(np.random.default_rng(size).integers(0, 1 << 63, size, np.uint64) * np.uint64(2))
        assert 3 * len(shingle_join.joined_blocks(found, common)) <= len(found) + 6


def test_line_sets_take_few_texts_of_a_batch_at_a_time():
    # Made-up documents of 4,000 characters, 20 MB in all.
    texts = ["\n".join(" ".join(words(i * 50 + k, 14)) for k in range(50)) for i in range(40)]
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(5000)), "text": [texts[i % 40] for i in range(5000)]})
    docs = SimpleNamespace(mapInArrow=lambda run, schema: run([batch]))
    common = SimpleNamespace(value=np.zeros(1 << line_dedup.CELL_BITS, np.uint8))
    tracemalloc.start()
    rows = sum(found.num_rows for found in line_dedup._from_sets(docs, common, line_dedup.Sets.prefixes, ""))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert rows > 5000 * 50
    assert peak < batch.nbytes
