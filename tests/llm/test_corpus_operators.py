"""The corpus operators on small built tables: NULLs, empty and long texts, ties,
repeated rows, empty tables and extra columns with clashing names.  Every text,
label and vector here is made up for the tests."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm import components, language, licenses, mixing, packing, resharding, simhash, token_files, tokens, toxicity, vector_search, winnowing
from strata.llm.common import held_out

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, row string, key string, copy string, "
          "share string, tie string, bucket string, toxicity string, fingerprint string, shard string, place string")
TOKENIZERS = ["byte_bpe_50k.json", "word_bpe_49k.json"]


def words(seed, n, of="river stone cloud paper winter garden music silver morning quiet letter forest".split()):
    pick = random.Random(seed)
    return " ".join(pick.choice(of) + str(pick.randrange(40)) for _ in range(n))


def texts():
    base = words(1, 120)
    near = base.replace(base.split()[60], "changed", 1)
    return [(5, base), (3, base), (9, near), (2, None), (7, ""), (8, " \n\t"), (11, words(2, 3)), (12, "Ünïcode 日本語 text <|endoftext|>"),
            (4, words(3, 9000)), (20, words(4, 50)), (20, words(4, 50)), (20, words(5, 50)), (None, words(6, 30)), (None, None), (31, "x" * 5000)]


@pytest.fixture(scope="module")
def table(spark):
    rows = [(i, t, "en", "a" if n % 3 else None, 1, *["clash"] * 10) for n, (i, t) in enumerate(texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def simhash_by_hand(text):
    parts = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(parts[i:i + 4]) for i in range(max(1, len(parts) - 3))] if parts else []
    found = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in found) > len(found))


def test_near_duplicates_equal_brute_force(table, empty):
    got = simhash.near_duplicates(table).collect()
    assert len(got) == len(texts())
    prints = [(i, simhash_by_hand(t)) for i, t in texts()]
    group = list(range(len(prints)))
    for a in range(len(prints)):
        for b in range(len(prints)):
            if bin(prints[a][1] ^ prints[b][1]).count("1") <= 4:
                group = [group[a] if g == group[b] else g for g in group]
    lowest = {g: min((i for (i, _), h in zip(prints, group) if h == g and i is not None), default=None) for g in group}
    want = sorted((str(i), f, str(lowest[g])) for (i, f), g in zip(prints, group))
    assert sorted((str(r.doc_id), r.fingerprint % 2**64, str(r.component_id)) for r in got) == want
    assert simhash.near_duplicates(empty).count() == 0


def test_one_row_of_each_group_stays(table, empty):
    kept = simhash.without_near_duplicates(table)
    groups = {r.root for r in simhash.near_duplicates(table).select("root").distinct().collect()}
    assert kept.columns == table.columns and kept.count() == len(groups)
    assert simhash.without_near_duplicates(empty).count() == 0


@pytest.mark.parametrize("most, at_a_time", [(1 << 26, 1 << 22), (200, 1 << 22), (1 << 26, 300)])  # few buckets, thousands, divided ones
def test_ball_hashing_links_what_all_pairs_link(spark, monkeypatch, most, at_a_time):
    monkeypatch.setattr(simhash, "VARIANTS_PER_BUCKET", most)
    monkeypatch.setattr(simhash, "VARIANTS_AT_A_TIME", at_a_time)
    pick = np.random.default_rng(3)
    prints = list(pick.integers(0, 2**63, 60))
    for _ in range(200):  # a few flipped bits away from an earlier one
        flips = sum(1 << int(b) for b in pick.choice(63, pick.integers(1, 8), replace=False))
        prints.append(int(prints[pick.integers(len(prints))]) ^ flips)
    prints = sorted({int(p) for p in prints})
    linked = components.components(simhash.links(spark.createDataFrame([(p,) for p in prints], "fingerprint long"))).collect()
    root = {p: p for p in prints}
    for _ in prints:
        new = {a: min(root[b] for b in prints if bin(a ^ b).count("1") <= 4) for a in prints}
        if new == root:
            break
        root = new
    assert {r.node: r.root for r in linked} == {p: r for p, r in root.items() if sum(x == r for x in root.values()) > 1}
    with pytest.raises(ValueError):
        simhash.links(spark.createDataFrame([(1,)], "fingerprint long"), 3)


def test_components_of_a_long_chain(spark):
    chain = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {r.root for r in components.components(chain).collect()} == {0}


def test_mixing_reaches_the_weights(spark, empty):
    rows = [(n, "word " * 10, "en", "big" if n % 10 else "small", 1, *["clash"] * 10) for n in range(6000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = mixing.mix_sources(docs, {"big": 0.5, "small": 0.5})
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(counts["big"] - 3000) < 250 and abs(counts["small"] - 3000) < 250
    assert sorted(map(tuple, mixed.collect())) == sorted(map(tuple, mixing.mix_sources(docs.repartition(7), {"big": 0.5, "small": 0.5}).collect()))
    assert {r.source for r in mixing.mix_sources(docs, {"small": 1.0}).select("source").distinct().collect()} == {"small"}
    assert mixing.mix_sources(empty).count() == 0


def test_mixing_takes_odd_rows_and_many_sources(table, monkeypatch):
    one = mixing.mix_sources(table)
    monkeypatch.setattr(mixing, "BROADCAST_ODDS", 0)
    assert sorted(map(str, one.collect())) == sorted(map(str, mixing.mix_sources(table).collect()))


def test_poisson_steps():
    first, steps = mixing.poisson_steps(2.0)
    assert first == 0 and steps[0] == pytest.approx(np.exp(-2)) and steps[-1] == pytest.approx(1)
    assert mixing.poisson_steps(0) == (0, [])
    draws = np.random.default_rng(1).random(20000)
    for mean in (900.0, 1e6):
        first, steps = mixing.poisson_steps(mean)
        repeats = first + np.searchsorted(steps, draws)
        assert np.mean(repeats) == pytest.approx(mean, rel=0.01) and np.var(repeats) == pytest.approx(mean, rel=0.05)
        assert len(steps) < 30 * mean**0.5 + 100


def test_a_crowd_of_similar_fingerprints_spreads_at_little_cost():
    bits = simhash.bucket_bits(168_000_000, 2081)
    pick = np.random.default_rng(5)
    crowd = np.full(4096, 0x123456789ABCDEF, np.uint64)  # similar ones: every bit differs in a tenth of them
    for bit in range(64):
        crowd ^= (pick.random(4096) < 0.1).astype(np.uint64) << np.uint64(bit)
    sizes = {}
    for buckets, packed in simhash._send(crowd, 2, bits):
        for bucket, blob in zip(buckets.tolist(), packed):
            sizes[bucket] = sizes.get(bucket, 0) + len(blob)
    assert sum(sizes.values()) <= 2048 * len(crowd)
    assert max(sizes.values()) / 8 < len(crowd) / 5  # single bits as buckets would gather 87 % of them in one


@pytest.mark.parametrize("name", TOKENIZERS)
def test_remembered_words_encode_as_whole_texts(name):
    whole = Tokenizer.from_file(path(name))
    pick, letters = random.Random(1), ["<|endoftext|>", "<|startoftext|> ", *"ab ., \n\t'sé日!\"-_ı İ ́K9  tth'll<|endoftext|>Σσ"]
    cases = [t for _, t in texts()] + ["".join(pick.choice(letters) for _ in range(pick.randrange(40))) for _ in range(3000)]
    for text in cases:
        assert tokens.encode(text, path(name)) == np.array(whole.encode(text or "", add_special_tokens=False).ids, "<u4").tobytes()


def test_packing_round_trip(table, empty):
    pieces = packing.token_pieces(table, path(TOKENIZERS[0]), 64)
    packed = packing.assign_sequences(pieces, 64).collect()
    end = {}
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == end.get(r.sequence_id, 0) and len(r.ids) == 4 * r.length and 1 <= r.length <= 64
        end[r.sequence_id] = r.offset + r.length
    assert max(end.values()) <= 64 and len(end) <= packing.least_sequences(np.array([r.length for r in packed]), 64) + 1
    long = sorted((r for r in packed if r.doc_id == 4), key=lambda r: r.piece)
    assert b"".join(r.ids for r in long) == tokens.encode(dict(texts())[4], path(TOKENIZERS[0])) + bytes(4)
    assert [r.start for r in long] == list(np.cumsum([0] + [r.length for r in long[:-1]])) and all(r.length == 64 for r in long[1:])
    assert packing.assign_sequences(packing.token_pieces(empty, path(TOKENIZERS[0]))).count() == 0


def test_groups_exchange_pieces(spark, monkeypatch):
    monkeypatch.setattr(packing, "PIECES_PER_GROUP", 400)
    pick = random.Random(2)
    lengths = [pick.randrange(1, 101) for _ in range(6000)]
    packed = packing.assign_sequences(spark.createDataFrame([(n,) for n in lengths], "length long"), 100)
    fill = [r.s for r in packed.groupBy("sequence_id").agg(F.sum("length").alias("s")).collect()]
    assert packed.count() == 6000 and max(fill) <= 100 and len(fill) <= 1.02 * packing.least_sequences(np.array(lengths), 100)


def test_lower_bound_never_exceeds_a_packing():
    pick = np.random.default_rng(4)
    for _ in range(200):
        lengths = pick.integers(1, 31, pick.integers(1, 40))
        bins, offsets = packing.best_fit_decreasing(lengths, 30)
        assert np.bincount(bins, weights=lengths).max() <= 30 and packing.least_sequences(lengths, 30) <= bins.max() + 1
    assert packing.least_sequences(np.array([16, 16, 16]), 30) == 3


def test_toxicity_learns_a_pair_of_terms():
    pick = np.random.default_rng(5)
    rows = (pick.random((3000, 4)) < 0.5).astype(np.float32)
    labels = ((rows[:, 0] + rows[:, 1]) == 2).astype(float)
    model = toxicity.FactorizationMachine.fit(np.arange(4), rows, labels, dropped=0.0)
    assert ((model.logits(rows) > 0) == (labels == 1)).mean() > 0.99


@pytest.mark.parametrize("toxic", [lambda a, b: a != b, lambda a, b: a and b])
def test_terms_that_tell_nothing_alone_are_learned_in_pairs(spark, toxic):
    pick = random.Random(9)
    rows = [(n, words(n, 12) + " grumblefish" * (n & 1) + " toadstool" * (n >> 1 & 1), int(bool(toxic(n & 1, n >> 1 & 1)))) for n in (pick.randrange(4000) * 4 + k % 4 for k in range(3000))]
    table = spark.createDataFrame(list({r[0]: r for r in rows}.values()), "doc_id long, text string, toxic int")
    model = toxicity.train(table.select("doc_id", "text"), table.where("doc_id % 3 > 0").select("doc_id", "toxic"))
    right = toxicity.score(table.where("doc_id % 3 = 0"), model).select(F.avg(((F.col("toxicity") >= 0.5) == (F.col("toxic") == 1)).cast("int"))).first()[0]
    assert right > 0.95


def test_toxicity_on_held_out_and_odd_rows(spark, table, empty):
    docs = spark.createDataFrame([(n, words(n, 40) + (" grumblefish" if n % 5 == 0 else "")) for n in range(600)], "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 5 == 0).cast("int").alias("toxic"), F.lit("x").alias("text"))
    labels = labels.unionByName(spark.createDataFrame([(None, 1, "x"), (3, None, "x")], "doc_id long, toxic int, text string"))
    model = toxicity.train(docs, labels.where(~held_out(F.col("doc_id"))))
    for r in toxicity.score(docs.where(held_out(F.col("doc_id"))), model).collect():
        assert (r.toxicity >= 0.3) == (r.doc_id % 5 == 0)
    scored = toxicity.score(table, model)
    assert scored.columns == table.columns and all(0 <= r.toxicity < 0.3 for r in scored.collect())
    nothing = toxicity.train(empty, labels)
    assert toxicity.score(docs, nothing).where("toxicity >= 0.3").count() == 0


def test_language_of_new_and_odd_texts(spark, table, empty):
    sets = {"aa": "stone river cloud".split(), "bb": "ørken fjære bølge".split(), "cc": "czas żaba źródło".split()}
    rows = [(n, words(n, 1 + n % 30, of), lang) for lang, of in sets.items() for n in range(150)]
    model = language.train(spark.createDataFrame([*rows, (1, "123", "zz"), (2, None, "zz"), (3, "abc", None)], "doc_id long, text string, lang string"))
    assert model.languages == sorted(sets)
    found = language.identify(spark.createDataFrame([(l, words(n + 900, 12, of)) for l, of in sets.items() for n in range(20)], "want string, text string"), model)
    assert found.where("want <> lang_pred").count() == 0
    odd = {r.text: r for r in language.identify(table, model).collect()}
    assert (odd[None].lang_pred, odd[""].lang_score, odd[" \n\t"].lang_pred) == ("und", 0.0, "und")
    assert language.train(empty).predict("some text")[0] == "und"


def test_a_language_of_mostly_copies_is_learned_from_its_other_texts(spark):
    sets = {"aa": "stone river cloud".split(), "bb": "ørken fjære bølge".split(), "cc": "czas żaba źródło".split()}
    rows = [(words(n, 12, of), lang) for lang, of in sets.items() for n in range(40)] + [("oh", "aa")] * 8000
    model = language.train(spark.createDataFrame(rows, "text string, lang string"), rows=120)
    assert [model.predict(words(n + 900, 12, of))[0] for of in sets.values() for n in range(20)] == [lang for lang in sets for _ in range(20)]


def test_signs_that_are_no_letters_have_no_language(spark):
    model = language.LanguageModel(["aa"], language.codewords(2), np.zeros((language.BUCKETS, 1)), np.zeros(1))
    assert [model.predict(t)[0] for t in ("½", "²①", "_9", "ª", "ж", "x²")] == ["und"] * 3 + ["aa"] * 3


def test_every_language_is_learned(spark):
    # Three hundred made-up languages, each of one own word.
    rows = [(f"{chr(0x4E00 + 7 * n)}{chr(0x5E00 + 11 * n)} " * (3 + k), f"l{n:03}") for n in range(300) for k in range(8)]
    model = language.train(spark.createDataFrame(rows, "text string, lang string"))
    assert len(model.languages) == 300
    assert np.mean([model.predict(text)[0] == lang for text, lang in rows[::8]]) > 0.95


def test_codewords_are_far_apart():
    for n in (2, 4, 5, 6, 40):
        codes = language.codewords(n)
        assert min((codes[a] != codes[b]).sum() for a in range(n) for b in range(a)) >= (1 if n == 2 else codes.shape[1] // 4)


def test_vector_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "ROWS_PER_TREE", 100)
    monkeypatch.setattr(vector_search, "ROWS_PER_PAGE", 8)
    monkeypatch.setattr(vector_search, "QUERIES_PER_BLOCK", 7)
    pick = np.random.default_rng(6)
    rows = [(n, [float(x) for x in pick.normal(size=6)]) for n in range(300)] + [(n, [0.5] * 6) for n in range(300, 420)]
    odd = [(900, None), (920, [1.0, None]), (940, [float("nan")] * 6), (960, [float("inf")] * 6), (980, []), (None, [1.0] * 6)]
    vectors = vector_search.quantized(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>"))
    got = {}
    for r in vector_search.top_k(vectors, vectors.where("vec_id % 20 = 0"), 5).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    whole = {n: np.floor(64.0 * np.float32(x).astype(float)).astype(int) for n, x in rows}
    for q in range(0, 420, 20):
        best = sorted((-int(whole[q] @ x), n) for n, x in whole.items() if n != q)[:5]
        assert sorted(got.pop(q)) == [(k + 1, n, -s) for k, (s, n) in enumerate(best)]
    assert not got and vector_search.top_k(vectors.where("false"), vectors.where("false")).count() == 0


def count_words(text):
    """Words as the fingerprints take them: Chinese characters one by one, other long runs cut every 16 characters."""
    return len(re.findall(r"[\u4e00-\u9fff]|[^\s\u4e00-\u9fff]{1,16}", text or ""))


def test_fingerprints_share_hashes_of_shared_runs(table, empty):
    fingered = winnowing.with_fingerprint(table, "text", "entries").withColumn("kept", winnowing.hashes("entries"))
    rows = fingered.select("doc_id", "text", "entries", "kept").collect()
    for r in rows:
        places = sorted(winnowing.LAST_POSITION - (e & winnowing.LAST_POSITION) for e in r.entries)
        count = count_words(r.text)
        assert len(places) == len(set(places)) and (not count) == (not places)
        if count:  # every window of four keeps a hash
            assert places[0] <= 3 and places[-1] >= count - 4 and all(b - a <= 4 for a, b in zip(places, places[1:]))
    by_id = {r.doc_id: r for r in rows}
    assert by_id[5].entries == by_id[3].entries
    assert len(set(by_id[5].kept) & set(by_id[9].kept)) > 0.8 * len(by_id[5].kept)
    assert not set(by_id[5].kept) & set(by_id[4].kept)


def test_shifted_passages_without_spaces_share_their_hashes(spark):
    pick = random.Random(8)
    rows = []
    for first, last in ((0x4E00, 0x9FA5), (0x3041, 0x3096), (0x0E01, 0x0E2E)):  # Chinese, Japanese, Thai
        passage = "".join(chr(pick.randint(first, last)) for _ in range(200))
        rows.append((passage, "abc" + chr(first) + passage))
    docs = winnowing.with_fingerprint(spark.createDataFrame(rows, "text string, shifted string"), "text", "a")
    found = winnowing.with_fingerprint(docs, "shifted", "b").select(winnowing.likeness(winnowing.hashes("a"), winnowing.hashes("b")).alias("like")).collect()
    assert all(r.like > 0.9 for r in found)


def test_next_document_by_descending_id(table, empty):
    beside = winnowing.with_next(table, lambda d: d.withColumn("size", F.length("text"))).collect()
    order = sorted((t for t in texts()), key=lambda t: (t[0] is None, -(t[0] or 0)))
    assert len(beside) == len(order)
    unique = {r.doc_id: r for r in beside if r.doc_id not in (None, 20)}
    for (i, _), (following, text) in zip(order, order[1:]):
        if i in unique and following not in (None, 20):
            assert unique[i].next_text == text and unique[i].next_size == (None if text is None else len(text))
    assert winnowing.with_next(empty, lambda d: d).count() == 0
    single = winnowing.with_next(table.where("doc_id = 5"), lambda d: d).collect()
    assert [r.next_text for r in single] == [single[0].text]


def test_packed_ids_round_trip():
    pick = np.random.default_rng(7)
    for n in (0, 1, 255, 256, 257, 3000):
        for high in (1, 2, 49_408, 2**32):
            ids = pick.integers(0, high, n).astype(np.uint32)
            ids[::50] = 2**32 - 1
            data = token_files.pack_ids(ids)
            for start, stop in ((0, n), (3, 200), (250, 700), (n, n)):
                assert (token_files.unpack_ids(data, start, stop) == ids[start:stop]).all()


def test_token_files_hold_all_documents_in_order(spark, table, empty):
    got = token_files.read_token_files(spark, token_files.write_token_files(table, path(TOKENIZERS[1]))).orderBy("start").collect()
    assert [r.doc_id for r in got] == sorted((i for i, _ in texts()), key=lambda i: (i is not None, i))
    assert [r.start for r in got] == list(np.cumsum([0] + [r.n_tokens for r in got[:-1]]))
    want = sorted(zlib.crc32(tokens.encode(t, path(TOKENIZERS[1])) + (2).to_bytes(4, "little")) for _, t in texts())
    assert sorted(zlib.crc32(r.ids) for r in got) == want
    summed = token_files.read_token_files(spark, token_files.write_token_files(table, path(TOKENIZERS[1])), checksums=True)
    assert sorted(r.ids_crc32 for r in summed.collect()) == want
    assert token_files.read_token_files(spark, token_files.write_token_files(empty, path(TOKENIZERS[1]))).count() == 0


def test_flow_moves_the_fewest_units():
    pick = random.Random(8)
    for _ in range(100):
        supply = [pick.randrange(50) for _ in range(5)]
        capacity = [sum(supply) * (j + 1) // 4 - sum(supply) * j // 4 for j in range(4)]
        flow = resharding.cheapest_flow(supply, capacity)
        assert [sum(f for (i, _), f in flow.items() if i == n) for n in range(5)] == supply
        assert [sum(f for (_, j), f in flow.items() if j == n) for n in range(4)] == capacity
        assert sum(f for (i, j), f in flow.items() if i != j) == sum(supply) - sum(map(min, supply, capacity))


def test_resharding_keeps_rows_and_even_sizes(spark, table, empty, scratch):
    rows = [(n, "w" * (n % 90), "en", "s", 1, *["clash"] * 10) for n in range(4000)]
    spark.createDataFrame(rows, SCHEMA).unionByName(table.where("doc_id is null or doc_id <> 4")).repartition(9).write.parquet(f"{scratch}/docs")
    docs = spark.read.parquet(f"{scratch}/docs")
    for shards in (4, 9, 24):
        got = resharding.reshard(docs, shards).collect()
        assert sorted(str(r.text) for r in got) == sorted(str(r.text) for r in docs.collect())
        slots, sizes = {}, {}
        for r in got:
            slots.setdefault(r.shard, []).append(r.slot)
            sizes[r.shard] = sizes.get(r.shard, 0) + len((r.text or "").encode()) + 8
        assert len(slots) == shards and all(sorted(s) == list(range(len(s))) for s in slots.values())
        assert max(sizes.values()) - min(sizes.values()) <= 2 * 5008  # the longest text is 5,000 bytes
    empty.write.parquet(f"{scratch}/none")
    assert resharding.reshard(spark.read.parquet(f"{scratch}/none"), 4).count() == 0


def test_an_even_table_is_left_alone(spark, scratch):
    spark.range(400).select(F.col("id").alias("doc_id"), F.lit("same").alias("text")).repartition(4).write.parquet(f"{scratch}/even")
    even = spark.read.parquet(f"{scratch}/even")
    assert resharding.reshard(even, 4).where("moved").count() == 0


def test_licence_phrases_and_changed_notices(spark, table, empty):
    notice = dict((l, t) for l, t in licenses.NOTICES)["bsd"]
    cases = {1: "MIT License, mit license; Mit-License", 2: "the GNU General Public License and CC BY", 3: "gnu general license", 4: None, 5: "",
             6: "before " + notice.replace("source and binary", "source or in binary").upper() + " after", 7: "apache\nlicense apache"}
    rows = [(i, t) for i, t in cases.items()] + [(1, cases[1])]
    got = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == len(rows)
    found = {r.doc_id: [(m.start, m.label, m.exact) for m in r.matches] for r in got}
    assert found[1] == [(0, "mit", True), (2, "mit", True), (4, "mit", True)]
    assert found[2] == [(1, "gpl", True), (6, "cc-by", True)] and found[7] == [(0, "apache", True)]
    assert found[3] == found[4] == found[5] == [] and [m[1:] for m in found[6]] == [("bsd", False)]
    assert licenses.scan_licenses(table).count() == len(texts()) and licenses.scan_licenses(empty).count() == 0


def test_a_notice_counts_only_in_its_order(spark):
    bsd = dict(licenses.NOTICES)["bsd"].split()
    added = " ".join(w + " so to say" * (n in (5, 12, 17)) for n, w in enumerate(bsd))
    cases = ["Some rights reserved. All rights are ours", "x All rights reserved. All rights reserved", "reserved all rights reserved rights", "one two " + added,
             " ".join(" ".join(bsd[n:n + 3]) for n in range(len(bsd) - 3, -1, -2)), "all rights reserved " * 3000]
    rows = licenses.scan_licenses(spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")).collect()
    found = {r.doc_id: [(m.start, m.label, round(m.share, 2)) for m in r.matches] for r in rows}
    assert found == {0: [], 1: [(1, "all-rights-reserved", 1.0)], 2: [(1, "all-rights-reserved", 1.0)],
                     3: [(2, "bsd", round(1 - 3 / (len(bsd) - 1), 2))], 4: [], 5: [(0, "all-rights-reserved", 1.0)]}
    for _, text in licenses.NOTICES:  # a place in a text has one hit of a template at most
        pairs = list(zip(text.split(), text.split()[1:]))
        assert len(pairs) == len(set(pairs))


def test_edited_text_is_recognised(spark, scratch):
    from strata.llm.queries import fingerprints_after_edit

    rows = [(n, words(n, 90)) for n in range(40)] + [(99, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    by_id = {r.doc_id: r for r in fingerprints_after_edit(spark, scratch).collect()}
    for n in range(1, 40):
        text, following = rows[n][1], rows[n - 1][1]
        cut = len(text) // 3
        assert by_id[n].edited_sha256 == hashlib.sha256((text[:len(text) - cut] + following[:cut]).encode()).hexdigest()
        assert by_id[n].near_edited > 0.3 > by_id[n].near_next
    assert by_id[99].near_edited == 1.0
