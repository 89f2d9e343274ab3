"""Results of the whole-table functions against plain versions, on made-up documents."""

import random
import re
import zlib

import pytest

from strata.llm import queries

WORDS = "the gnu general public license mit apache cc by river, stone (cloud) Ärger 2024".split()


@pytest.fixture(scope="module")
def documents(spark, tmp_path_factory):
    pick, root = random.Random(11), str(tmp_path_factory.mktemp("tables"))
    texts = [" ".join(pick.choice(WORDS) for _ in range(pick.randrange(120))) for _ in range(80)]
    rows = [*enumerate(texts), (100, None), (101, ""), (102, texts[3]), (103, "MIT-License; GNU  General\nPublic LICENSE")]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(3).write.parquet(f"{root}/documents.parquet")
    return root, dict(rows)


def test_license_phrases_are_counted_at_every_place(spark, documents):
    root, texts = documents
    phrases = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
    want = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        found = [(at, label) for phrase, label in phrases.items() for at in range(len(words)) if words[at:at + len(phrase.split())] == phrase.split()]
        places = [at for at, _ in found]
        want[i] = (len(words), len(found), min(places, default=None), max(places, default=None), ",".join(sorted({label for _, label in found})))
    got = {r.doc_id: tuple(r)[1:6] for r in queries.license_mentions(spark, root).collect()}
    assert got == want and any(w[1] > 1 for w in want.values())


def test_shards_hold_every_document_once(spark, documents):
    root, texts = documents
    rows = queries.resharded_documents(spark, root).collect()
    data = {i: (text or "").encode() for i, text in texts.items()}
    assert {r.doc_id: (r["size"], r.text_crc32, r.law, r.grown_shard) for r in rows} == {i: (len(d) + 8, zlib.crc32(d), "bytes", None) for i, d in data.items()}
    slots = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
    assert set(slots) <= set(range(24)) and all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_copies_share_a_group(spark, documents):
    root, texts = documents
    got = {r.doc_id: r for r in queries.near_duplicate_groups(spark, root).collect()}
    assert got.keys() == texts.keys() and all(re.fullmatch("[0-9a-f]{16}", r.fingerprint) and r.component_id <= i for i, r in got.items())
    assert got[102].component_id == got[3].component_id and got[100].fingerprint == got[101].fingerprint == "0" * 16
