"""A text quality classifier learned from heuristics instead of labels.

Several labellers look at simple statistics of a text and vote good, bad or
nothing. Expectation-maximisation over the votes of all documents estimates how
far each labeller can be trusted. The resulting probabilities are the training
labels of a linear scorer over hashed byte trigrams and those statistics, which then rates
every document, also where the labellers are silent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.shingles import word_hashes

TRAINING_DOCUMENTS = 4_000
SLOTS = 1 << 13
BAD, GOOD, SILENT = 0, 1, 2
# Statistic -> (good up to here, bad from here); between the two the labeller is silent.
LABELLERS = {
    "symbols": (0.01, 0.06),  # share of characters that are unusual punctuation
    "capitals": (0.25, 0.6),  # share of letters that are capitals
    "stutter": (0.05, 0.2),  # share of words that repeat the one before
    "sameness": (0.6, 0.8),  # share of words that occurred before in their stretch
    "separators": (0.02, 0.2),  # vertical bars per word
    "marks": (0.4, 0.9),  # punctuation marks per word
    "breathless": (40.0, 120.0),  # words per full stop, question or exclamation mark
}
STRETCH = 1000  # words among which repeats are counted, as any long text repeats words naturally
_UNUSUAL = np.array([chr(b) in "#$%&*+/<=>@[\\]^_`{|}~" for b in range(256)])
_MARK = np.array([33 <= b < 127 and not chr(b).isalnum() for b in range(256)])


def statistics(text: str) -> list[float]:
    """The statistics that the labellers judge, in their order; short texts get lenient shares."""
    seen = np.bincount(np.frombuffer(text.encode(), np.uint8), minlength=256)
    capitals, small = seen[65:91].sum(), seen[97:123].sum()
    words = word_hashes(text)
    n = max(1, len(words))
    fresh = sum(len(np.unique(words[at:at + STRETCH])) for at in range(0, len(words), STRETCH))
    return [seen[_UNUSUAL].sum() / len(text), capitals / (20 + capitals + small), (words[1:] == words[:-1]).sum() / n,
            (len(words) - fresh) / n, seen[ord("|")] / n, seen[_MARK].sum() / (10 + n),
            n / (1 + seen[ord(".")] + seen[ord("?")] + seen[ord("!")])]


def votes(text: str | None) -> int:
    """The labellers' votes as one number in base 3, or -1 for a NULL or empty text."""
    if not text:
        return -1
    found = [GOOD if x <= good else BAD if x >= bad else SILENT for x, (good, bad) in zip(statistics(text), LABELLERS.values())]
    return sum(v * 3 ** k for k, v in enumerate(found))


def label_model(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Probability that a document with each vote pattern is good, by expectation-maximisation."""
    cast = patterns[:, None] // 3 ** np.arange(len(LABELLERS)) % 3
    one_hot = np.eye(3)[cast]  # [pattern, labeller, vote]
    good = np.clip(0.8 - 0.6 * (cast == BAD).any(1), 0, 1).astype(float)
    for _ in range(rounds):
        log = []
        for share in (1 - good, good):
            weight = share * counts
            chance = np.einsum("p,plv->lv", weight, one_hot) + 0.1
            chance /= chance.sum(1, keepdims=True)
            log.append(np.einsum("plv,lv->p", one_hot, np.log(chance)) + np.log(weight.sum() + 1))
        good = 1 / (1 + np.exp(np.clip(log[0] - log[1], -50, 50)))
    return good


def trigram_slots(text: str) -> np.ndarray:
    """Hashed slots of all byte trigrams of the text."""
    data = np.frombuffer(text.encode(), np.uint8).astype(np.uint32)
    joined = data[:-2] | data[1:-1] << np.uint32(8) | data[2:] << np.uint32(16)
    return (joined * np.uint32(2654435761)) >> np.uint32(32 - 13)


def scorer_inputs(text: str) -> np.ndarray:
    """Share of every trigram slot, then the labellers' statistics, squeezed into 0 to 1."""
    slots = trigram_slots(text)
    raw = np.array(statistics(text)) / [bad for _, bad in LABELLERS.values()]
    return np.concatenate([np.bincount(slots, minlength=SLOTS) / max(1, len(slots)), np.minimum(raw, 1)]).astype(np.float32)


def train_scorer(texts: list[str], good: np.ndarray, steps: int = 400) -> np.ndarray:
    """Weights of a logistic scorer over ``scorer_inputs``, with the bias last."""
    x = np.stack([scorer_inputs(t) for t in texts])
    middle, scale = x.mean(0), 1 / (x.std(0) + 1e-3)
    x = (x - middle) * scale
    weights, bias = np.zeros(x.shape[1], np.float32), 0.0
    speed = np.zeros_like(weights)
    for _ in range(steps):
        error = (1 / (1 + np.exp(-np.clip(x @ weights + bias, -50, 50))) - good).astype(np.float32)
        speed = 0.9 * speed + error @ x / len(x) + 1e-3 * weights
        weights -= 0.02 * speed
        bias -= 0.2 * float(error.mean())
    return np.append(weights * scale, bias - float((weights * scale) @ middle))


def learn(docs: DataFrame, documents: int = TRAINING_DOCUMENTS) -> np.ndarray | None:
    """Scorer weights from the votes on all of ``docs`` and about ``documents`` of its texts; None without texts."""
    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([pa.array([votes(t) for t in batch.column(0).to_pylist()], pa.int64())], names=["votes"])

    # At most 3 ** labellers patterns.
    rows = docs.select("text").mapInArrow(vote, "votes long").where("votes >= 0").groupBy("votes").count().collect()
    if not rows:
        return None
    rows.sort()
    patterns, counts = np.array([r.votes for r in rows]), np.array([r["count"] for r in rows])
    good = dict(zip(patterns.tolist(), label_model(patterns, counts)))
    share = min(1.0, documents / counts.sum())
    sample = docs.where((F.length("text") > 0) & (F.pmod(F.xxhash64("doc_id", F.lit(9)), F.lit(1_000_000)) <= int(share * 1_000_000)))
    texts = sorted(r.text for r in sample.select("text").collect())
    return train_scorer(texts, np.array([good[votes(t)] for t in texts])) if texts else None


def rate(docs: DataFrame, weights: np.ndarray | None) -> DataFrame:
    """``doc_id``, ``score`` (probability of good quality) and ``kept`` (at least 0.5) of every row.

    NULL and empty texts score 0 and are not kept.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def score(text: str | None) -> float:
        if not text:
            return 0.0
        value = scorer_inputs(text) @ shared.value[:-1] + shared.value[-1]
        return float(1 / (1 + np.exp(-np.clip(value, -50, 50))))

    def rated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [score(t) for t in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(scores, pa.float64())], names=["doc_id", "score"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", "text").mapInArrow(rated, f"doc_id {key}, score double")
            .withColumn("kept", F.col("score") >= 0.5))
