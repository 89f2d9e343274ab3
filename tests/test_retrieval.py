"""Chunks, term index and BM25 ranking against plain-Python versions."""

import math
import re
from collections import Counter

import duckdb
import pytest

from strata.operators import retrieval
from strata.plans import retrieval as plan

TERM = re.compile(r"[^\W_]+")


def py_words(text):
    return text.split()


def py_chunks(doc_id, text, size=200, overlap=50):
    w = py_words(text)
    out, i, step = [], 0, size - overlap
    while i * step < len(w):
        start = i * step
        if i > 0 and len(w) <= start + overlap:
            break
        piece = w[start:start + size]
        out.append((doc_id, i, start, len(piece), " ".join(piece)))
        i += 1
    return out


def py_terms(text):
    return [t.lower() for t in TERM.findall(text)]


@pytest.fixture(scope="module")
def docs(small):
    rows = duckdb.sql(f"SELECT doc_id, text FROM read_parquet('{small}/documents.parquet')").fetchall()
    return rows


@pytest.fixture(scope="module")
def expected_chunks(docs):
    out = []
    for doc_id, text in docs:
        if text is not None:
            out.extend(py_chunks(doc_id, text))
    return out


def test_chunks_match_python(spark, small, expected_chunks):
    got = [tuple(r) for r in plan.document_chunks(spark, small).collect()]
    assert Counter(got) == Counter(expected_chunks)


def test_chunk_edge_cases(spark):
    # Made-up documents: empty, blank, exactly one window, and one word over.
    rows = [(1, ""), (2, "   "), (3, " ".join(f"w{i}" for i in range(200))), (4, " ".join(f"w{i}" for i in range(201))), (5, None),
            (6, " ".join(f"w{i}" for i in range(351)))]
    df = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = sorted((r.doc_id, r.chunk_idx, r.first_word, r.n_words) for r in retrieval.chunk_documents(df).collect())
    want = sorted((c[0], c[1], c[2], c[3]) for d, t in rows if t is not None for c in py_chunks(d, t))
    assert got == want
    assert (3, 0, 0, 200) in got and all(c[0] != 3 or c[1] == 0 for c in got)


def test_index_matches_python(spark, small, expected_chunks):
    want = Counter()
    for doc_id, idx, _, _, text in expected_chunks:
        terms = py_terms(text)
        for term, tf in Counter(terms).items():
            want[(term, doc_id, idx, tf, len(terms))] += 1
    got = Counter(tuple(r) for r in plan.chunk_index(spark, small).collect())
    assert got == want


def test_chunks_are_counted_row_by_row(spark, small):
    found = plan.chunk_index(spark, small)
    assert found.collect()
    # Chunks with ids of their own need no table of postings in memory.
    ran = found._jdf.queryExecution().executedPlan().executedPlan().toString()
    assert "Aggregate" not in ran and "Exchange hashpartitioning" not in ran


def test_index_sums_up_repeated_chunks(spark):
    # Made-up texts: chunks whose ids come twice, with the same or another text, or with no id.
    rows = [(1, 0, "b a B"), (1, 0, "b a B"), (1, 1, "a"), (2, 0, "x y z"), (2, 0, "w"), (None, 0, "n"), (None, 0, "n"), (3, 0, ""), (3, 0, None), (4, 0, "-- A, a")]
    got = retrieval.index_chunks(spark.createDataFrame(rows, "doc_id long, chunk_idx long, text string"))
    assert got.columns == ["term", "doc_id", "chunk_idx", "tf", "chunk_len"]
    assert Counter(map(tuple, got.collect())) == Counter([
        ("a", 1, 0, 2, 3), ("b", 1, 0, 4, 3), ("a", 1, 1, 1, 1), ("x", 2, 0, 1, 3), ("y", 2, 0, 1, 3), ("z", 2, 0, 1, 3), ("w", 2, 0, 1, 1),
        ("n", None, 0, 2, 1), ("a", 4, 0, 2, 2)])


@pytest.fixture(scope="module")
def expected_top(small, expected_chunks):
    reqs = duckdb.sql(f"SELECT item_id, text FROM read_parquet('{small}/benchmark.parquet')").fetchall()
    chunk_terms = {(d, i): Counter(py_terms(t)) for d, i, _, _, t in expected_chunks}
    lengths = {k: sum(v.values()) for k, v in chunk_terms.items()}
    n_chunks = len(chunk_terms)
    avg = sum(lengths.values()) / n_chunks
    df = Counter(t for c in chunk_terms.values() for t in c)
    want = {}
    for item_id, text in reqs:
        q = Counter(py_terms(text or ""))
        scores = []
        for key, tfs in chunk_terms.items():
            s = 0.0
            for term, qtf in q.items():
                tf = tfs.get(term, 0)
                if tf:
                    idf = math.log(1 + (n_chunks - df[term] + 0.5) / (df[term] + 0.5))
                    s += qtf * idf * tf * 2.2 / (tf + 1.2 * (1 - 0.75 + 0.75 * lengths[key] / avg))
            if s > 0:
                scores.append((-round(s, 9), key[0], key[1], s))
        for rank, (_, d, i, s) in enumerate(sorted(scores)[:5], start=1):
            want[(item_id, rank)] = (d, i, s)
    return want


# The session's broadcast limit doesn't change the result.
@pytest.mark.parametrize("broadcast_limit", [None, "-1"])
def test_bm25_matches_python(spark, small, expected_top, broadcast_limit):
    want = expected_top
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    if broadcast_limit:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    try:
        got = {(r.item_id, r.rank): (r.doc_id, r.chunk_idx, r.score) for r in plan.best_chunks(spark, small).collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert got.keys() == want.keys()
    for k, (d, i, s) in want.items():
        assert got[k][:2] == (d, i) and math.isclose(got[k][2], s, rel_tol=1e-9)


def test_a_stored_index_answers_any_requests_without_the_texts(spark, small, scratch, expected_top):
    check = lambda rows, want: [(r.item_id, r.rank, r.doc_id, r.chunk_idx) for r in sorted(rows, key=lambda r: (r.item_id, r.rank))] == [(*k, d, i) for k, (d, i, _) in sorted(want.items())]
    assert check(plan.best_indexed_chunks(spark, small).collect(), expected_top)
    retrieval.store_index(plan.document_chunks(spark, small), "stored_chunks", scratch, buckets=8)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for part in ("item_id % 2 = 0", "item_id % 2 = 1"):
            found = retrieval.search_index("stored_chunks", spark.read.parquet(f"{small}/benchmark.parquet").where(part))
            assert check(found.collect(), {k: v for k, v in expected_top.items() if k[0] % 2 == ("1" in part.split("=")[1])})
            plan_text = found._jdf.queryExecution().executedPlan().toString()
            assert "documents.parquet" not in plan_text and found.inputFiles() and not any("documents" in f for f in found.inputFiles())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    retrieval.store_index(plan.document_chunks(spark, small).where("false"), "no_chunks", f"{scratch}/none", buckets=2)
    assert retrieval.search_index("no_chunks", spark.read.parquet(f"{small}/benchmark.parquet")).count() == 0


def test_a_search_scores_chunks_where_their_postings_lie(spark, small, scratch, expected_top, monkeypatch):
    monkeypatch.setattr(retrieval, "PASS_TERMS", 2000)  # several passes over the index
    monkeypatch.setattr(retrieval, "BUCKET_CHUNKS", 50)
    retrieval.store_index(plan.document_chunks(spark, small), "chunks_in_place", scratch)
    found = retrieval.search_index("chunks_in_place", spark.read.parquet(f"{small}/benchmark.parquet"))
    got = {(r.item_id, r.rank): (r.doc_id, r.chunk_idx) for r in found.collect()}
    assert got == {key: best[:2] for key, best in expected_top.items()}
    # Only best chunks per request are shuffled, neither postings nor scores.
    moved = [line for line in found._jdf.queryExecution().executedPlan().toString().splitlines() if " Exchange " in line]
    assert moved and all("hashpartitioning(item_id" in line for line in moved)


@pytest.mark.parametrize("pass_terms", [100_000, 2000])
def test_retrieval_builds_postings_once_and_moves_only_best_chunks(spark, small, expected_top, monkeypatch, pass_terms):
    frame = type(spark.range(0))
    plans, checkpoint = [], frame.checkpoint
    monkeypatch.setattr(retrieval, "PASS_TERMS", pass_terms)
    monkeypatch.setattr(frame, "checkpoint", lambda df, **how: plans.append(df._jdf.queryExecution().executedPlan()) or checkpoint(df, **how))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1k")  # less than the request terms take
    try:
        got = {(r.item_id, r.rank): (r.doc_id, r.chunk_idx) for r in plan.best_chunks(spark, small).collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert got == {key: best[:2] for key, best in expected_top.items()}
    leaves = plans[0].initialPlan().collectLeaves()
    read = [leaves.apply(i).output().mkString(" ") for i in range(leaves.size())]
    assert read and all("term#" in columns for columns in read)  # postings and request terms, no chunk's text or list of terms
    assert not any("Exchange hashpartitioning(doc_id" in line and "item_id" in line for line in plans[0].executedPlan().toString().splitlines())


def test_repeated_chunks_count_as_one_with_all_their_terms(spark):
    # Made-up texts; the chunk of document 1 comes twice, and one chunk has no term.
    chunks = spark.createDataFrame([(1, 0, "red fox"), (1, 0, "red fox"), (2, 0, "red"), (3, 0, "- -"), (None, 0, "blue"), (None, 0, "blue")], "doc_id long, chunk_idx long, text string")
    requests = spark.createDataFrame([(1, "Fox"), (2, "blue blue"), (3, None), (4, "none")], "item_id long, text string")
    got = {r.item_id: (r.rank, r.doc_id, r.score) for r in retrieval.retrieve(chunks, requests).collect()}
    score = lambda qtf, tf, size: qtf * math.log(1 + 5.5 / 1.5) * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * size / (7 / 6)))
    assert got == {1: (1, 1, pytest.approx(score(1, 2, 2))), 2: (1, None, pytest.approx(score(2, 2, 1)))}
