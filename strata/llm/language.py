"""Language identification with error-correcting output codes.

Every learned language has a codeword of bits.  One linear classifier per bit
reads the byte n-grams of a text and predicts whether the bit is set.  The text
gets the language whose codeword the classifiers contradict least, each bit
weighted by how sure its classifier is, so a few wrong bits are corrected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Text bytes as read by the classifiers: lower-case letters, all else a space.
FOLDED = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
BUCKETS = 1 << 14
#: Bytes looked at together, so that very long texts need little memory.
STEP = 1 << 18
#: About so many labelled documents are learned from, shared among the languages,
#: and about so many of each language at least.
TRAINING_ROWS = 6000
LEAST_ROWS = 12
#: More than language tags name in practice; the model and its sample are bounded by it.
MOST_LANGUAGES = 1000
#: Below this lead over the second language (score difference) a text is ambiguous.
CLEAR_LEAD = 0.2


def ngrams(text: str | None) -> Iterator[np.ndarray]:
    """Hashed byte pairs and triples of a text, a step at a time."""
    folded = np.frombuffer(b" " + (text or "").encode("utf-8", "ignore").translate(FOLDED) + b" ", np.uint8)
    for at in range(0, len(folded) - 2, STEP):
        part = folded[at:at + STEP + 2].astype(np.uint32)
        pairs = part[:-1] * np.uint32(0x9E3779B1) + part[1:] * np.uint32(0x85EBCA77)
        triples = pairs[:-1] + part[2:] * np.uint32(0xC2B2AE3D) + np.uint32(0x27D4EB2F)
        yield np.concatenate([pairs[:-1] >> np.uint32(18), triples >> np.uint32(18)])


def codewords(languages: int, seed: int = 7) -> np.ndarray:
    """One row of -1 and 1 per language, far apart from each other.

    Up to five languages get every possible split into two sides.  More get the
    random code, out of many, whose closest two rows differ most.
    """
    if languages <= 5:
        splits = [[1] + [1 if split >> k & 1 else -1 for k in range(languages - 1)] for split in range(2 ** (languages - 1) - 1)]
        return np.array(splits, np.float32).reshape(-1, languages).T
    random, width = np.random.default_rng(seed), int(np.ceil(10 * np.log2(languages)))
    codes = [random.choice(np.array([-1, 1], np.float32), (languages, width)) for _ in range(50)]
    return max(codes, key=lambda c: -(c @ c.T - 2 * width * np.eye(languages)).max())


@dataclass
class LanguageModel:
    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray  # BUCKETS rows, one column per bit
    bias: np.ndarray

    def margins(self, text: str | None) -> np.ndarray:
        """How strongly each classifier says that its bit is set."""
        total, count = np.zeros(len(self.bias)), 0
        for grams in ngrams(text):
            total += self.weights[grams].sum(axis=0, dtype=np.float64)
            count += len(grams)
        return total / max(count, 1) + self.bias

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """The language, a score from 0 to 1, and whether a second one is close."""
        if not self.languages or not any(map(str.isalpha, text or "")):
            return "und", 0.0, True
        if len(self.languages) == 1:
            return self.languages[0], 1.0, False
        loss = np.logaddexp(0, -self.codes * self.margins(text)).sum(axis=1)
        odds = np.exp(loss.min() - loss)
        odds /= odds.sum()
        second, best = np.argsort(odds, kind="stable")[-2:]
        return self.languages[best], float(odds[best]), bool(odds[best] - odds[second] < CLEAR_LEAD)


def _fit(rows: list[bytes], bits: np.ndarray, epochs: int = 40, rate: float = 30.0, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """Logistic regressions, one per bit, by AdaGrad on small batches.

    Each row holds the buckets of a text's n-grams, then their counts.
    """
    random = np.random.default_rng(seed)
    weights, bias = np.zeros((BUCKETS, bits.shape[1]), np.float32), np.zeros(bits.shape[1], np.float32)
    seen_w, seen_b = np.full_like(weights, 1e-8), np.full_like(bias, 1e-8)
    for _ in range(epochs):
        for part in np.array_split(random.permutation(len(rows)), -(-len(rows) // 256)):
            x = np.zeros((len(part), BUCKETS), np.float32)
            for at, row in enumerate(part):
                places, counts = np.frombuffer(rows[row], "<i4").reshape(2, -1)
                x[at, places] = counts / counts.sum()
            error = -bits[part] / (1 + np.exp(bits[part] * (x @ weights + bias))) / len(part)
            grad_w, grad_b = x.T @ error, error.sum(axis=0)
            seen_w, seen_b = seen_w + grad_w**2, seen_b + grad_b**2
            weights -= rate * grad_w / np.sqrt(seen_w)
            bias -= 0.1 * grad_b / np.sqrt(seen_b)
    return weights, bias


def train(docs: DataFrame, rows: int = TRAINING_ROWS) -> LanguageModel:
    """Learn from the text and lang of about ``rows`` documents.

    Every language gets an equal share of them, or all it has.  Texts are counted
    and chosen by their hash, so copies count once.  Those without a letter or
    with a NULL lang teach nothing.  Only the MOST_LANGUAGES most frequent
    languages are learned.
    """
    usable = docs.select("text", "lang").where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    distinct = usable.select("lang", F.xxhash64("text")).distinct()
    counts = distinct.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(MOST_LANGUAGES).collect()
    languages = sorted(r.lang for r in counts)
    if len(languages) < 2:
        return LanguageModel(languages, codewords(2), np.zeros((BUCKETS, 1), np.float32), np.zeros(1, np.float32))
    quota = max(rows / len(languages), LEAST_ROWS)
    shares = docs.sparkSession.createDataFrame([(r.lang, quota / r["count"]) for r in counts], "lang string, share double")
    drawn = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / float(1 << 30)
    sample = usable.join(F.broadcast(shares), "lang").where(drawn < F.col("share"))
    sample = sample.groupBy(F.xxhash64("text").alias("h"), "lang").agg(F.min("text").alias("text"))

    def count(batches):
        for batch in batches:
            found = []
            for text in batch["text"].to_pylist():
                counts = sum((np.bincount(g, minlength=BUCKETS) for g in ngrams(text)), np.zeros(BUCKETS, np.int64))
                at = np.flatnonzero(counts)
                found.append(np.stack([at, counts[at]]).astype("<i4").tobytes())
            yield pa.RecordBatch.from_arrays([batch["h"], batch["lang"], pa.array(found, pa.binary())], ["h", "lang", "grams"])

    learned = sample.select("h", "lang", "text").mapInArrow(count, "h long, lang string, grams binary").toPandas().sort_values(["h", "lang"])
    codes = codewords(len(languages))
    weights, bias = _fit(list(learned["grams"]), codes[[languages.index(lang) for lang in learned["lang"]]])
    return LanguageModel(languages, codes, weights, bias)


def identify(docs: DataFrame, model: LanguageModel, prefix: str = "lang_") -> DataFrame:
    """Add lang_pred, lang_score and lang_ambiguous to every document.

    Columns of these names are replaced; ``prefix`` gives them others.  A text that is NULL or has no letter is ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # BUCKETS x bits numbers

    @F.pandas_udf("language string, score double, ambiguous boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(t) for t in texts], columns=["language", "score", "ambiguous"])

    found = docs.withColumn("__predicted", predict("text"))
    return found.withColumns({
        f"{prefix}pred": F.col("__predicted.language"), f"{prefix}score": F.col("__predicted.score"),
        f"{prefix}ambiguous": F.col("__predicted.ambiguous")}).drop("__predicted")
