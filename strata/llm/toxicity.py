"""Toxicity scores from a factorization machine over hashed terms.

Terms are the distinct lower-cased words of a text and, for longer words, their
first letters, so that inflected and compound forms share evidence.  The model
has a weight per term and a short vector per term.  The product of two vectors is
the weight of the pair, which lets it learn pairs, such as an insult together
with the mention of a group, that a sum of single weights misses.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\W\d_]+")
PREFIX = 5
BUCKETS = 1 << 22
#: Labelled documents that a model learns from, at most.
TRAINING_ROWS = 16_000
#: Terms that a model holds, at most, and the evidence (G-test) each needs.
MODEL_TERMS = 2048
LEAST_EVIDENCE = 16.0
#: The most frequent other terms, tried in pairs, and the evidence that a term needs
#: within the texts that have some other one.  It is higher, as there are many pairs
#: and frequent words of one language go together anyway.
PAIRED_TERMS = 1024
LEAST_PAIR_EVIDENCE = 200.0
#: Words whose terms a Python worker remembers.
WORDS_KEPT = 500_000


def word_terms(word: str) -> tuple[int, ...]:
    """Hashed terms of one lower-case word: itself and, if longer, its beginning."""
    whole = zlib.crc32(word.encode()) % BUCKETS
    return (whole, zlib.crc32(b"^" + word[:PREFIX].encode()) % BUCKETS) if len(word) > PREFIX else (whole,)


@dataclass
class FactorizationMachine:
    """score = sigmoid(bias + sum of weights + sum of products of term vectors)."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def logits(self, rows: np.ndarray) -> np.ndarray:
        """``rows`` marks the terms that each text has."""
        sums = rows @ self.vectors
        pairs = 0.5 * ((sums**2).sum(axis=1) - rows @ (self.vectors**2).sum(axis=1))
        return self.bias + rows @ self.weights + pairs

    @classmethod
    def fit(cls, terms: np.ndarray, rows: np.ndarray, labels: np.ndarray, factors: int = 8, epochs: int = 20,
            rate: float = 0.05, decay: float = 1e-5, dropped: float = 0.1, seed: int = 7) -> FactorizationMachine:
        """Minimise the logistic loss with AdaGrad on small batches.

        A share of the terms is dropped at random each time, so that the model
        learns to tell a text by any one of its telling terms.
        """
        random = np.random.default_rng(seed)
        share = (labels.sum() + 0.1) / (len(labels) + 1.0)
        model = cls(terms, float(np.log(share / (1 - share))), np.zeros(len(terms)), random.normal(0, 0.01, (len(terms), factors)))
        seen_w, seen_v, seen_b = np.full(len(terms), 1e-6), np.full((len(terms), factors), 1e-6), 1e-6
        for _ in range(epochs if len(terms) else 0):
            for part in np.array_split(random.permutation(len(labels)), -(-len(labels) // 256)):
                x = rows[part] * (random.random((len(part), len(terms)), np.float32) >= dropped)
                error = (1 / (1 + np.exp(-model.logits(x))) - labels[part]) / len(part)
                grad_w = error @ x + decay * model.weights
                grad_v = (x * error[:, None]).T @ (x @ model.vectors) - (error @ x)[:, None] * model.vectors + decay * model.vectors
                grad_b = error.sum()
                seen_w, seen_v, seen_b = seen_w + grad_w**2, seen_v + grad_v**2, seen_b + grad_b**2
                model.weights -= rate * grad_w / np.sqrt(seen_w)
                model.vectors -= rate * grad_v / np.sqrt(seen_v)
                model.bias -= rate * grad_b / np.sqrt(seen_b)
        return model


class Terms(dict):
    """Places of a word's terms in a model, found on first use."""

    def __init__(self, terms: np.ndarray):
        self.places = {int(term): place for place, term in enumerate(terms)}

    def __missing__(self, word: str) -> tuple[int, ...]:
        found = tuple(self.places[t] for t in word_terms(word) if t in self.places)
        if len(self) < WORDS_KEPT:
            self[word] = found
        return found

    def of(self, text: str | None) -> list[int]:
        return sorted(set().union(*map(self.__getitem__, WORD.findall((text or "").lower()))))


def _rows(found: list[list[int]], width: int) -> np.ndarray:
    rows = np.zeros((len(found), width), np.uint8)
    for at, places in enumerate(found):
        rows[at, places] = 1
    return rows


def _telling(seen: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """One cell's share of a G-test; an empty cell has none."""
    return np.where(seen > 0, seen * np.log(np.maximum(seen, 1e-9) / np.maximum(expected, 1e-9)), 0.0)


def pair_evidence(rows: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """How much each term tells, at most, about texts that have some other term.

    A term that is as frequent in both classes can still tell them apart together
    with a second one.  ``rows`` marks the terms of each text.
    """
    both, toxic = np.zeros((2, rows.shape[1], rows.shape[1]), np.float32)
    for at in range(0, len(rows), 2048):
        part, bad = rows[at:at + 2048].astype(np.float32), labels[at:at + 2048] > 0
        both += part.T @ part
        toxic += part[bad].T @ part[bad]
    best = np.zeros(rows.shape[1])
    for a in range(rows.shape[1]):  # the texts that have term a, split by each other term and by label
        texts, share = both[a, a], toxic[a, a] / max(both[a, a], 1)
        without, toxic_without = texts - both[a], toxic[a, a] - toxic[a]
        best = np.maximum(best, 2 * (
            _telling(toxic[a], both[a] * share) + _telling(both[a] - toxic[a], both[a] * (1 - share))
            + _telling(toxic_without, without * share) + _telling(without - toxic_without, without * (1 - share))))
    return best


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> FactorizationMachine:
    """Learn from at most ``rows`` labelled documents, chosen by a hash of their id.

    ``labels`` holds (doc_id, toxic); NULLs are left out and a document with
    several labels counts as toxic if one says so.  Spark counts the terms; only
    those that tell the classes apart, the most frequent others, and the sample's rows
    of both reach the driver.  Of the others the model keeps those that tell something
    in a pair.  Without both classes the model scores every text alike.
    """
    chosen = (labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    chosen = docs.sparkSession.createDataFrame(chosen.toPandas(), chosen.schema)  # bounded by ``rows``
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))
    sample = sample.checkpoint()

    def terms(batches):
        for batch in batches:
            found = [np.array(sorted({t for w in set(WORD.findall((text or "").lower())) for t in word_terms(w)}), np.int32)
                     for text in batch["text"].to_pylist()]
            toxic = np.repeat(batch["toxic"].to_numpy(), [len(f) for f in found]).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([np.zeros(0, np.int32), *found])), pa.array(toxic)], ["term", "toxic"])

    size = sample.agg(F.count("*").alias("n"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("t")).first()
    counts = sample.select("text", "toxic").mapInArrow(terms, "term int, toxic long").groupBy("term").agg(
        F.sum("toxic").cast("double").alias("a"), F.count("*").cast("double").alias("n"))
    part = lambda seen, expected: F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)
    toxic, clean = F.lit(float(size.t)), F.lit(float(size.n - size.t))
    share = F.col("n") / (toxic + clean)
    evidence = 2 * (part(F.col("a"), share * toxic) + part(F.col("n") - F.col("a"), share * clean)
                    + part(toxic - F.col("a"), (1 - share) * toxic) + part(clean - F.col("n") + F.col("a"), (1 - share) * clean))
    best = counts.where("n >= 3").select("term", evidence.alias("g")).where(F.col("g") >= LEAST_EVIDENCE)
    alone = {r.term for r in best.orderBy(F.desc("g"), "term").limit(MODEL_TERMS).collect()}
    others = counts.where("n >= 3").orderBy(F.desc("n"), "term").limit(PAIRED_TERMS).collect() if 0 < size.t < size.n else []
    candidates = np.array(sorted(alone | {r.term for r in others}), np.int64)

    def places(batches):
        lookup = Terms(candidates)
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch["toxic"].cast(pa.int64()), pa.array([lookup.of(t) for t in batch["text"].to_pylist()], pa.list_(pa.int32()))], ["toxic", "places"])

    sample_rows = sample.orderBy("doc_id").select("toxic", "text").mapInArrow(places, "toxic long, places array<int>").toPandas()
    found, toxic = _rows(list(sample_rows["places"]), len(candidates)), sample_rows["toxic"].to_numpy(np.float64)
    kept = np.isin(candidates, list(alone)) | (pair_evidence(found, toxic) >= LEAST_PAIR_EVIDENCE)
    return FactorizationMachine.fit(candidates[kept], found[:, kept].astype(np.float32), toxic)


def score(docs: DataFrame, model: FactorizationMachine, name: str = "toxicity") -> DataFrame:
    """Add a score from 0 to 1 to every document as column ``name``, replacing one
    of that name.  NULL text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # at most MODEL_TERMS short vectors

    @F.pandas_udf("double")
    def toxicity(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = shared.value
        lookup = Terms(model.terms)
        for part in texts:
            # A few rows at a time: each is a full row of model terms.
            slices = [part[at:at + 256] for at in range(0, len(part), 256)]
            logits = [model.logits(_rows([lookup.of(t) for t in some], len(model.terms)).astype(np.float32)) for some in slices]
            yield pd.Series(1 / (1 + np.exp(-np.concatenate([np.zeros(0), *logits]))))

    return docs.withColumn(name, toxicity("text"))
