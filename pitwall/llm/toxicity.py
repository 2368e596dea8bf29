"""A toxicity classifier on character n-grams.

Every word is a bag of hashed character n-grams, each with an embedding. A
passage is the average of its words' vectors and goes into a linear softmax;
embeddings and softmax are trained jointly. A misspelt insult shares most n-grams
with the known spelling and so lands near it.

A few words make a long document toxic, so the classifier looks at passages of a
few words: a document scores as its most toxic passage. Training starts with
random passages, labelled as their documents are, and goes on with the passage
of each document that the model itself finds most toxic. After training, a word's contribution is one
number, so scoring is a moving average over each whole text.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The fit uses at most this many labelled texts of at most this many bytes each.
SAMPLED_TEXTS, SAMPLED_BYTES = 4_000, 16_384
PASSAGE = 10
BUCKET_BITS, WIDTH = 17, 4
GRAMS = (3, 4, 5)
DECAY = 1e-6


@cache
def _word_characters() -> np.ndarray:
    return np.array([chr(c).isalnum() for c in range(1 << 16)])


def _features(text: str) -> tuple[np.ndarray, np.ndarray, int]:
    """Bucket and word number of every character n-gram of a text, and how many words it has.

    A word's n-grams may include the mark before or after it.
    """
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), "<u4")
    marked = np.zeros(len(codes) + 2, np.uint64)
    marked[1:-1] = np.where(_word_characters()[np.minimum(codes, 0xFFFF)], codes, 0)
    inside = marked > 0
    word = np.cumsum(inside[1:] & ~inside[:-1]) - 1
    count = int(word[-1]) + 1 if len(word) else 0
    buckets, words = [], []
    value, whole = marked.copy(), np.ones(len(marked), bool)
    for size in range(2, max(GRAMS) + 1):
        value = value[:-1] * np.uint64(0x100000001B3) + marked[size - 1:]
        whole = whole[:-1] & inside[size - 2:-1] if size > 2 else whole[:-1]
        if size in GRAMS:
            at = np.flatnonzero(whole)
            mixed = (value[at] + np.uint64(size)) * np.uint64(0x9E3779B97F4A7C15)
            buckets.append((mixed >> np.uint64(64 - BUCKET_BITS)).astype(np.int32))
            words.append(word[at])
    return np.concatenate(buckets), np.concatenate(words), count


@dataclass
class ToxicityModel:
    """``weights`` holds what every n-gram bucket adds to the log-odds of being toxic."""

    weights: np.ndarray
    bias: float

    def score(self, text: str) -> float:
        """The probability that the most toxic passage is toxic; a text without words gets the base rate."""
        best = self.worst_passage(*_features(text))[1]
        return float(1 / (1 + np.exp(-np.clip(best + self.bias, -500, 500))))

    def worst_passage(self, buckets: np.ndarray, words: np.ndarray, count: int) -> tuple[int, float]:
        """First word and log-odds, without the bias, of the most toxic passage."""
        if not count:
            return 0, 0.0
        grams = np.maximum(np.bincount(words, minlength=count), 1)
        total = np.append(0, np.cumsum(np.bincount(words, self.weights[buckets], count) / grams))
        size = min(PASSAGE, count)
        means = (total[size:] - total[:-size]) / size
        first = int(means.argmax())
        return first, float(means[first])


def _passages(texts: list[str], toxic: np.ndarray, model: ToxicityModel | None) -> list[tuple]:
    """N-gram buckets, their shares in the passage, and the label, of passages of every text.

    Without a model, a few random passages of each text; with one, the most toxic passage.
    """
    random, found = np.random.default_rng(11), []
    for text, label in zip(texts, toxic.tolist()):
        buckets, words, count = _features(text)
        if not count:
            continue
        grams = np.bincount(words, minlength=count)
        last = max(1, count - PASSAGE + 1)
        firsts = [model.worst_passage(buckets, words, count)[0]] if model else \
            random.integers(0, last, 20 if label else 3)
        for first in firsts:
            rows = (words >= first) & (words < first + PASSAGE)
            share = 1 / (grams[words[rows]] * min(PASSAGE, count))
            found.append((buckets[rows], share.astype(np.float32), label))
    return found


def fit(texts: list[str], toxic: np.ndarray, rounds: int = 4, steps: int = 25) -> ToxicityModel:
    """Train embeddings and softmax jointly by full-batch Adam over passages of ``texts``."""
    rate = float(np.clip(np.mean(toxic) if len(toxic) else 0.01, 0.01, 0.4))
    random = np.random.default_rng(7)
    embed = random.normal(0, 0.01, (1 << BUCKET_BITS, WIDTH))
    soft = np.append(np.ones(WIDTH), np.log(rate / (1 - rate)))
    model = ToxicityModel(np.zeros(1 << BUCKET_BITS, np.float32), float(soft[-1]))
    if len(set(toxic.tolist())) < 2:
        return model
    moments = [np.zeros_like(embed), np.zeros_like(embed), np.zeros_like(soft), np.zeros_like(soft)]
    clean, time = [], 0
    for turn in range(rounds):
        found = _passages(texts, toxic, model if turn else None)
        clean += [part for part in found if not part[2]]
        parts = clean + [part for part in found if part[2]]
        if not parts:
            break
        buckets, share = (np.concatenate([part[i] for part in parts]) for i in (0, 1))
        passage = np.repeat(np.arange(len(parts)), [len(part[0]) for part in parts])
        truth = np.array([part[2] for part in parts], float)
        weight = np.where(truth > 0, rate / max(1, truth.sum()), (1 - rate) / max(1, len(clean)))
        for _ in range(steps):
            time += 1
            logit = np.bincount(passage, embed.dot(soft[:-1])[buckets] * share, len(parts)) + soft[-1]
            error = (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - truth) * weight
            pull = np.bincount(buckets, error[passage] * share, 1 << BUCKET_BITS)
            slopes = (pull[:, None] * soft[:-1] + DECAY * embed, np.append(pull.dot(embed), error.sum()))
            for slot, (value, slope) in enumerate(zip((embed, soft), slopes)):
                first, second = moments[2 * slot], moments[2 * slot + 1]
                first += 0.1 * (slope - first)
                second += 0.01 * (slope**2 - second)
                value -= 0.3 * (first / (1 - 0.9**time)) / (np.sqrt(second / (1 - 0.99**time)) + 1e-6)
        model = ToxicityModel(embed.dot(soft[:-1]).astype(np.float32), float(soft[-1]))
    return model


def train(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on a bounded sample of the documents labelled in ``labels`` (``doc_id``, ``toxic``).

    Rows without an id, text or label are left out, and without both classes
    the model answers the base rate. The sample is the smallest hashes of the ids, so it does not
    depend on how the tables are partitioned.
    """
    chosen = (labels.filter("doc_id is not null and toxic is not null").groupBy("doc_id")
              .agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id")).limit(SAMPLED_TEXTS))
    sample = (docs.filter(F.octet_length("text") <= SAMPLED_BYTES).select("doc_id", "text")
              .join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"]).toPandas()
              .sort_values("doc_id", ignore_index=True))
    return fit(sample["text"].tolist(), sample["toxic"].to_numpy(dtype=int))


def toxicity(model: ToxicityModel, text: str = "text") -> Column:
    """A column with the score of each whole text, 0 to 1; null counts as empty."""
    shared = {"model": model}

    @F.pandas_udf("double")
    def score(values: pd.Series) -> pd.Series:
        return values.map(shared["model"].score).astype(float)

    return score(F.coalesce(F.col(text), F.lit("")))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, with all their columns."""
    return docs.filter(toxicity(model) < threshold)
