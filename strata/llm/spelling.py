"""Spelling variants: words one edit apart, found by finite-state composition.

The vocabulary is a minimised acceptor: a graph in which shared beginnings and
shared endings of words are stored once.  Composed with a transducer that makes one
edit and with the acceptor again, it accepts exactly the pairs of words that differ
by one inserted, deleted or replaced letter.

One edit leaves the first or the second half of a word alone.  So pairs are
enumerated in partitions of words that begin with the same half, or end with it, and
each partition starts at the state which that half leads to.  A partition with too
many letters is halved again in the same way, so none outgrows a task and no pair is
lost.  Every pair is found in one partition only: where its first difference lies.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.common import saved

#: A word is a run of these letters.
LETTERS = "A-Za-zÀ-ÿ"
LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}
#: Distinct words that a task counts before it passes them on.
WORDS_COUNTED = 200_000
#: Letters that one partition enumerates pairs from.
LETTERS_PER_PARTITION = 1 << 18
PARTITION = ["short", "head", "tail"]


def word_counts(docs: DataFrame, least_letters: int = 6, least_count: int = 5) -> DataFrame:
    """Return (word, n) for the words of all texts that are long and frequent enough.

    A-Z are lower-cased, other letters stay as they are.  NULL texts have no words.
    """
    run = re.compile(f"[{LETTERS}]{{{least_letters},}}")

    def rows(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([w.translate(LOWER) for w in counts], pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    def count(batches):
        counts: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(run.findall(text.as_py() or ""))
                if len(counts) > WORDS_COUNTED:
                    yield rows(counts)
                    counts = Counter()
        yield rows(counts)

    found = docs.select("text").mapInArrow(count, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


class Acceptor:
    """Minimised acyclic automata that share their states.

    A state is a number and ``arcs`` holds its letters with the states they lead to.
    State 0 accepts.  All words of one automaton are equally long.
    """

    def __init__(self):
        self.arcs: list[dict[str, int]] = [{}]
        self.known: dict[tuple, int] = {(): 0}

    def _state(self, arcs: dict[str, int]) -> int:
        key = tuple(arcs.items())
        if key not in self.known:
            self.known[key] = len(self.arcs)
            self.arcs.append(arcs)
        return self.known[key]

    def add(self, words: list[str]) -> int | None:
        """The start of an automaton for sorted, equally long words; None for no words."""
        if not words:
            return None
        open_states: list[dict[str, int]] = [{}]
        for word, after in zip(words, [*words[1:], ""]):
            open_states += [{} for _ in range(len(word) + 1 - len(open_states))]
            for at in range(len(word), len(commonprefix([word, after])), -1):
                done = self._state(open_states.pop())
                open_states[-1][word[at - 1]] = done
        return self._state(open_states[0])

    def common(self, a: int, b: int) -> Iterator[str]:
        """Every ending that is accepted from both states."""
        waiting = [("", a, b)]
        while waiting:
            ending, a, b = waiting.pop()
            if a == 0:
                yield ending
            one, other = self.arcs[a], self.arcs[b]
            waiting += [(ending + letter, one[letter], other[letter]) for letter in one.keys() & other.keys()]


def one_edit_pairs(words: Iterable[str], short: int, open_end: bool = True) -> Iterator[tuple[str, str]]:
    """Pairs of sorted words one edit apart, of which one at least has ``short`` letters.

    The other has as many or one more.  The acceptor is walked on both sides of the
    edit: the same letters before it, then one letter replaced or inserted, then an
    ending that both sides accept.  An insertion among equal letters counts at the
    last of them.  Without ``open_end``, a letter added behind a word is no pair here.
    """
    words = list(words)
    acceptor = Acceptor()
    shorter = acceptor.add([w for w in words if len(w) == short])
    longer = acceptor.add([w for w in words if len(w) == short + 1])
    arcs, common = acceptor.arcs, acceptor.common
    waiting = [("", shorter, longer)] if shorter is not None else []
    while waiting:
        start, a, b = waiting.pop()
        letters = sorted(arcs[a])
        for at, one in enumerate(letters):
            for other in letters[at + 1:]:
                for ending in common(arcs[a][one], arcs[a][other]):
                    yield start + one + ending, start + other + ending
        for new, behind in arcs[b].items() if b is not None else ():
            if a == 0 and open_end:
                yield start, start + new
            for letter in arcs[a].keys() & arcs[behind].keys() - {new}:
                for ending in common(arcs[a][letter], arcs[behind][letter]):
                    yield start + letter + ending, start + new + letter + ending
        following = arcs[b] if b is not None else {}
        waiting += [(start + letter, state, following.get(letter)) for letter, state in arcs[a].items()]


def _halved(parts: DataFrame) -> DataFrame:
    """Each word twice: its first half fixed as head, and its second half as tail.

    ``short`` letters of ``rest`` are open in the shorter words of a partition.
    """
    half, size = F.floor(F.col("short") / 2).cast("int"), F.length("rest")
    back = F.col("short") - half
    begins = F.struct((F.col("short") - half).alias("short"), F.concat("head", F.substring("rest", F.lit(1), half)).alias("head"), "tail",
                      F.substring("rest", half + 1, size).alias("rest"), "n")
    ends = F.struct(half.alias("short"), "head", F.concat(F.substring("rest", size - back + 1, back), "tail").alias("tail"),
                    F.substring("rest", F.lit(1), size - back).alias("rest"), "n")
    return parts.select(F.explode(F.when(F.col("short") > 1, F.array(begins, ends)).otherwise(
        F.array(F.struct("short", "head", "tail", "rest", "n")))).alias("part")).select("part.*")


def _partitions(words: DataFrame) -> DataFrame:
    """The words dealt into partitions, each small enough for a task."""
    size = F.length("word")
    # Partners are equally long or one letter longer, so a word plays two parts.
    short = F.explode(F.filter(F.array(size, size - 1), lambda n: n > 0))
    waiting = words.select(short.alias("short"), F.lit("").alias("head"), F.lit("").alias("tail"), F.col("word").alias("rest"), "n")
    ready = []
    while True:
        waiting = saved(_halved(waiting), "spelling-partitions")
        letters = waiting.where("short > 1").groupBy(*PARTITION).agg(F.sum(F.length("rest")).alias("letters"))
        large = saved(letters.where(F.col("letters") > LETTERS_PER_PARTITION).select(*PARTITION), "spelling-large")
        if large.isEmpty():
            break
        ready.append(waiting.join(large, PARTITION, "left_anti"))
        waiting = waiting.join(large, PARTITION, "left_semi")
    for part in ready:
        waiting = waiting.unionByName(part)
    return waiting


def near_words(words: DataFrame) -> DataFrame:
    """Every word of (word, n) that has others one edit away.

    Returns word, n, n_near (how many others) and form with form_n, the most frequent
    of them; ties go to the first in code-point order.
    """

    def compose(batches):
        rows = (row for batch in batches for row in zip(*(batch[name].to_pylist() for name in [*PARTITION, "rest", "n"])))
        out: list[tuple] = []
        for (short, head, tail), members in groupby(rows, itemgetter(0, 1, 2)):
            counts = {rest: n for *_, rest, n in members}
            if len(counts) == 1:
                continue
            found: dict[str, list] = {}
            for pair in one_edit_pairs(counts, short, open_end=not tail):
                for word, near in (pair, pair[::-1]):
                    form = (-counts[near], head + near + tail)
                    best = found.setdefault(word, [0, form])
                    best[0] += 1
                    best[1] = min(best[1], form)
            out += [(head + word + tail, counts[word], n_near, form, -less) for word, (n_near, (less, form)) in found.items()]
            if len(out) > 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*out)], names)
                out = []
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*out)], names)

    names = ["word", "n", "n_near", "form", "form_n"]
    dealt = _partitions(words).repartition(*PARTITION).sortWithinPartitions(*PARTITION, "rest")
    found = dealt.mapInArrow(compose, "word string, n long, n_near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best")
    return found.groupBy("word", "n").agg(F.sum("n_near").alias("n_near"), best).select(
        "word", "n", "n_near", F.col("best.form").alias("form"), (-F.col("best.less")).alias("form_n"))


def _ends(forms: DataFrame) -> DataFrame:
    """Follow (word, form) to the last form; each round doubles the steps taken."""
    ends = saved(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = ends.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ends = saved(ends.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-roots")
        if ends.where("moved").isEmpty():
            return ends.select("word", "root")
        ends = ends.drop("moved")


def variant_groups(words: DataFrame, times: int = 5) -> DataFrame:
    """Group the rare spellings of (word, n) with the frequent ones.

    A word's form is its most frequent near word, if that is at least ``times`` as
    frequent; its root is where the chain of forms ends, or the word itself.  Returns
    one row per word: word, form, root, n, n_near and form_n.  Chains never turn back,
    as frequency grows along them.  Words must be distinct and not NULL.
    """
    if times < 2:
        raise ValueError("a form must be at least twice as frequent")
    words = saved(words.select("word", F.col("n").cast("long").alias("n")), "spelling-words")
    near = saved(near_words(words), "spelling-near")
    frequent = F.col("form_n") >= times * F.col("n")
    forms = near.select("word", "n_near", F.when(frequent, F.col("form")).alias("form"), F.when(frequent, F.col("form_n")).alias("form_n"))
    ends = _ends(forms.where("form is not null"))
    return words.join(forms, "word", "left").join(ends, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")
