"""Quality rules, spelling variants and hard negatives against plain versions.
All texts, labels and vectors are made up for the tests."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import hard_negatives, quality, spelling
from strata.llm.queries import quality_verdicts

PROSE = "the river runs past old mills and a quiet garden where people meet on warm evenings to talk".split()


def article(lines):
    return "\n".join("In " + " ".join(random.Random(n).sample(PROSE, len(PROSE))) + f" since {n}." for n in range(lines))


def measured_by_hand(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[n:n + 8]) for n in range(len(words) - 7)]
    often = Counter(windows)
    repeated = {n + k for n, w in enumerate(windows) if often[w] > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_measures_equal_a_plain_count(spark):
    pick = random.Random(1)
    texts = [None, "", " \n\t", "one", "a b c d e f g h", "a b c d e f g h " * 2, "a " * 40, article(3), article(3) + "\n" + article(3), "\n\n x\nx\nx \n x", "é|ü 日 <b>\x0b" * 9,
             *(" ".join(pick.choice("ab") for _ in range(pick.randrange(60))) for _ in range(60)), article(2000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "n int, text string").withColumn("measures", F.lit("clash"))
    got = {r.n: tuple(r.measures) for r in quality.with_measures(docs).collect()}
    assert got == {n: measured_by_hand(text) for n, text in enumerate(texts)}


def test_bad_lines_go_and_documents_of_bad_lines_are_rejected(spark):
    menu = "Home | News | Sport | Contact us"
    cases = {
        "prose": (article(6), True, []),
        "menu above prose": (menu + "\n" + article(6), True, ["navigation"]),
        "notices": ("This site uses cookies to work well.\n" + article(4) + "\nShare", True, ["boilerplate", "navigation"]),
        "menus": ("\n".join(f"Page {n} | {menu} {n}" for n in range(12)), False, ["navigation"] * 12),
        "marks": ("\n".join("so%%% many&&& words$$$ with### marks*** here!!! again" + str(n) for n in range(6)), False, ["punctuation"] * 6),
        "stutter": (" ".join(w + " " + w + " " + w for w in article(2).split()), False, ["boilerplate"]),
        "short": ("Too short to keep.", False, []),
        "copied": ("\n".join([article(1)] * 9), False, []),
        "Chinese": ("河 水 流 过 安 静 的 花 园 。\n" + " ".join(chr(0x4E00 + n) for n in range(60)) + "。", True, []),
    }
    docs = spark.createDataFrame([(k, v[0]) for k, v in cases.items()], "name string, text string")
    for row in quality.judged(docs).collect():
        text, kept, rules = cases[row.name]
        assert (row.kept, [f.rule for f in row.cleaned.faults]) == (kept, rules), row.name
        removed = {f.line for f in row.cleaned.faults}
        assert row.cleaned.text == "\n".join(line for line in text.split("\n") if line not in removed)


def test_verdicts_of_a_whole_table(spark, scratch):
    rows = [(1, article(5), "x"), (2, None, "x"), (2, None, "x"), (3, "", None)]
    spark.createDataFrame(rows, "doc_id long, text string, kept string").write.parquet(f"{scratch}/documents.parquet")
    got = sorted((r.doc_id, r.n_words, r.base_failed, r.kept) for r in quality_verdicts(spark, scratch).collect())
    assert got == [(1, len(article(5).split()), False, True), (2, 0, True, False), (2, 0, True, False), (3, 0, True, False)]
    assert quality.judged(spark.createDataFrame([], "text string")).count() == 0


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    return (len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1) or (len(a) + 1 == len(b) and any(b[:n] + b[n + 1:] == a for n in range(len(b))))


def made_up_words(seed, count, letters="abé"):
    pick = random.Random(seed)
    return sorted({"".join(pick.choice(letters) for _ in range(pick.randrange(1, 9))) for _ in range(count)})


def test_acceptor_accepts_its_words_with_the_fewest_states():
    words = [w for w in made_up_words(2, 400) if len(w) == 5]
    acceptor = spelling.Acceptor()
    start = acceptor.add(words)
    assert sorted(acceptor.common(start, start)) == words
    endings = {tuple(sorted(w[n:] for w in words if w.startswith(b[:n]))) for b in words for n in range(6)}
    assert len(acceptor.arcs) == len(endings)


@pytest.mark.parametrize("most", [spelling.LETTERS_PER_PARTITION, 40])  # whole halves, and partitions halved again
def test_near_words_equal_all_pairs(spark, monkeypatch, most):
    monkeypatch.setattr(spelling, "LETTERS_PER_PARTITION", most)
    pick = random.Random(3)
    words = {w: pick.choice([1, 2, 5, 10, 60, 400]) for w in [*made_up_words(4, 250), "a" * 5000, "a" * 5001, "𝒳yz", "xyz", "ÿyz"]}
    got = {r.word: tuple(r) for r in spelling.variant_groups(spark.createDataFrame(list(words.items()), "word string, n long")).collect()}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    form = {w: min(vs, key=lambda v: (-words[v], v)) for w, vs in near.items() if vs}
    form = {w: f for w, f in form.items() if words[f] >= 5 * words[w]}

    def root(word):
        return root(form[word]) if word in form else word

    assert got == {w: (w, form.get(w), root(w), n, len(near[w]), words.get(form.get(w))) for w, n in words.items()}
    assert len(form) > 50 and any(form.get(f) for f in form.values())


def test_words_are_counted_over_all_texts(spark, monkeypatch):
    monkeypatch.setattr(spelling, "WORDS_COUNTED", 2)
    rows = [("Garden garden-GARDEN, gardens1garden",), ("ÉCOLES école écoles ÉCOLES",), (None,), ("",), ("short words here",)] * 2
    counts = spelling.word_counts(spark.createDataFrame(rows, "text string"), 6, 2)
    assert {r.word: r.n for r in counts.collect()} == {"garden": 8, "gardens": 2, "Écoles": 4, "écoles": 2}
    none = spelling.word_counts(spark.createDataFrame([], "text string"))
    assert spelling.variant_groups(none).count() == 0


@pytest.mark.parametrize("rows_per_block", [hard_negatives.CANDIDATES_PER_BLOCK, 50])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, rows_per_block):
    for name, value in {"CANDIDATES_PER_BLOCK": rows_per_block, "ANCHORS_PER_BLOCK": 20, "ANCHORS_PER_CLUSTER": 5, "STEP": 16}.items():
        monkeypatch.setattr(hard_negatives, name, value)
    pick = np.random.default_rng(5)
    centres = pick.normal(size=(6, 5))
    rows = [(n, int(pick.integers(3)), [int(v) for v in np.floor(30 * (centres[n % 6] + 0.3 * pick.normal(size=5)))]) for n in range(300)]
    rows += [(n, n % 2, [7] * 5) for n in range(300, 360)] + [(n, n % 2, [0] * 5) for n in range(360, 370)]  # many ties, and vectors without a direction
    odd = [(None, 1, [1] * 5), (801, None, [1] * 5), (802, 1, None), (803, 1, [5, 5]), (804, 1, [])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, label int, x array<long>").withColumn("rank", F.lit("clash"))
    got = sorted(map(tuple, hard_negatives.mine(vectors, vectors.where("vec_id % 7 = 0"), 4, 3).collect()))
    want = []
    for anchor, label, x in rows:
        if anchor % 7:
            continue
        scored = sorted((-int(np.dot(x, y)), i, kind) for i, kind, y in rows if i != anchor)
        for less, positive, _ in [s for s in scored if s[2] == label][:4]:
            fit = [(i, -s) for s, i, kind in scored if kind != label and 80 * -less <= 100 * -s <= 100 * -less][:3]
            want += [(anchor, positive, n + 1, i, -less, s) for n, (i, s) in enumerate(fit)]
    assert got == sorted(want) and len(want) > 300
    nothing = vectors.where("false")
    assert hard_negatives.mine(nothing, nothing).count() == 0


def test_members_stop_early_on_a_shared_list(monkeypatch):
    pick = np.random.default_rng(6)
    candidates = np.concatenate([pick.normal(size=(20_000, 8)), 9 + pick.normal(size=(500, 8))])
    anchors = 9 + pick.normal(size=(3, 8))
    seen = []
    monkeypatch.setattr(hard_negatives.Best, "add", lambda self, scores, ids, add=hard_negatives.Best.add: (seen.append(len(ids)), add(self, scores, ids))[1])
    best = [[hard_negatives.Best(5, -np.inf, np.inf)] for _ in anchors]
    hard_negatives.walk(anchors, best, lambda at: np.full(len(candidates), True), candidates, np.arange(len(candidates)))
    for x, (window,) in zip(anchors, best):
        assert window.ids.tolist() == np.argsort(-(candidates @ x), kind="stable")[:5].tolist()
    assert sum(seen) < 0.3 * len(anchors) * len(candidates)
