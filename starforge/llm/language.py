"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads a text's UTF-8 bytes in both directions, labels every
position with a distribution over the learned languages, and a document's
probabilities are the mean over its positions. It is trained in numpy by
backpropagation through time on a bounded sample of labelled text windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 64  # bytes that the network reads at a time
HIDDEN = 16
DOCUMENTS_PER_LANGUAGE = 400
WINDOWS_PER_DOCUMENT = 8
STEPS, BATCH, RATE = 250, 256, 0.02
BLOCK_BYTES = 1 << 17  # bytes labelled at once in a task
UNKNOWN = "und"
TELLING, SURE = 16, 0.7  # characters of a text, and probability of ``und``, from which it can be rejected


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


@dataclass
class Network:
    """Languages and weights. Each direction has a byte table, recurrent weights and output weights."""

    languages: list[str]
    tables: list[np.ndarray]  # [256, 3 * HIDDEN]: reset gate, update gate, candidate
    recurrent: list[np.ndarray]  # [HIDDEN, 3 * HIDDEN]
    output: list[np.ndarray]  # [HIDDEN, languages]
    bias: np.ndarray

    @classmethod
    def new(cls, languages: list[str], rng: np.random.Generator) -> Network:
        def draw(rows: int, columns: int, scale: float) -> list[np.ndarray]:
            return [rng.normal(0, scale, (rows, columns)).astype(np.float32) for _ in range(2)]

        return cls(languages, draw(256, 3 * HIDDEN, 0.3), draw(HIDDEN, 3 * HIDDEN, 0.2),
                   draw(HIDDEN, len(languages), 0.2), np.zeros(len(languages), np.float32))

    def weights(self) -> list[np.ndarray]:
        return [*self.tables, *self.recurrent, *self.output, self.bias]

    def read(self, text: np.ndarray, valid: np.ndarray, side: int, keep: list | None = None) -> np.ndarray:
        """Scores by position of one direction, for bytes [time, windows]; ``keep`` collects each step's values."""
        steps = range(len(text)) if side == 0 else range(len(text) - 1, -1, -1)
        state = np.zeros((text.shape[1], HIDDEN), np.float32)
        scores = np.empty((len(self.languages), *text.shape), np.float32)
        for t in steps:
            inputs, inner = self.tables[side][text[t]], state @ self.recurrent[side]
            gates = _sigmoid(inputs[:, :2 * HIDDEN] + inner[:, :2 * HIDDEN])
            reset, update = gates[:, :HIDDEN], gates[:, HIDDEN:]
            candidate = np.tanh(inputs[:, 2 * HIDDEN:] + reset * inner[:, 2 * HIDDEN:])
            before, state = state, candidate + update * (state - candidate)
            state *= valid[t][:, None]
            if keep is not None:
                keep.append((t, before, reset, update, candidate, inner[:, 2 * HIDDEN:], state))
            scores[:, t] = (state @ self.output[side]).T
        return scores

    def probabilities(self, text: np.ndarray, valid: np.ndarray, keep: tuple = (None, None)) -> np.ndarray:
        """Distribution over languages at every position, [languages, time, windows]."""
        scores = self.read(text, valid, 0, keep[0]) + self.read(text, valid, 1, keep[1])
        scores += self.bias[:, None, None]
        scores = np.exp(scores - scores.max(0))
        return scores / scores.sum(0)

    def gradients(self, text: np.ndarray, valid: np.ndarray, label: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean cross-entropy over all positions, in the order of ``weights``."""
        kept: tuple[list, list] = ([], [])
        error = np.moveaxis(self.probabilities(text, valid, kept), 0, -1).copy()
        error[:, np.arange(text.shape[1]), label] -= 1
        error *= (valid / valid.sum())[..., None]
        tables, recurrent, output = [], [], []
        for side in (0, 1):
            by_step = np.zeros((*text.shape, 3 * HIDDEN), np.float32)
            d_recurrent, d_output = np.zeros_like(self.recurrent[side]), np.zeros_like(self.output[side])
            d_state = np.zeros((text.shape[1], HIDDEN), np.float32)
            for t, before, reset, update, candidate, inner, state in reversed(kept[side]):
                d_output += state.T @ error[t]
                d_state = (d_state + error[t] @ self.output[side].T) * valid[t][:, None]
                d_candidate = d_state * (1 - update) * (1 - candidate ** 2)
                d_reset = d_candidate * inner * reset * (1 - reset)
                d_update = d_state * (before - candidate) * update * (1 - update)
                d_inner = np.concatenate([d_reset, d_update, d_candidate * reset], 1)
                by_step[t] = np.concatenate([d_reset, d_update, d_candidate], 1)
                d_recurrent += before.T @ d_inner
                d_state = d_state * update + d_inner @ self.recurrent[side].T
            one_hot = np.eye(256, dtype=np.float32)[text.ravel()]
            tables.append(one_hot.T @ by_step.reshape(-1, 3 * HIDDEN))
            recurrent.append(d_recurrent)
            output.append(d_output)
        return [*tables, *recurrent, *output, error.sum((0, 1))]


def windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All bytes of the texts in columns of ``WINDOW``: bytes and validity by [time, column], and each column's text."""
    sizes = np.array([len(t) for t in texts])
    columns = -(-sizes // WINDOW)
    owner = np.repeat(np.arange(len(texts)), columns)
    padded = np.zeros(len(owner) * WINDOW, np.uint8)
    valid = np.zeros(len(padded), np.float32)
    starts = (np.cumsum(columns) - columns) * WINDOW
    place = np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
    padded[place] = np.frombuffer(b"".join(texts), np.uint8)
    valid[place] = 1
    return (np.ascontiguousarray(padded.reshape(-1, WINDOW).T), np.ascontiguousarray(valid.reshape(-1, WINDOW).T), owner)


def train(texts: list[str], labels: list[str], seed: int = 3) -> Network:
    """Fit a network to labelled text windows with Adam."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    network = Network.new(languages, rng)
    by_language = [[t.encode()[:WINDOW] for t, x in zip(texts, labels) if x == name and t] for name in languages]
    weights = network.weights()
    mean, spread = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, STEPS + 1):
        label = rng.integers(len(languages), size=BATCH)  # languages alike, however many rows they have
        text, valid, _ = windows([by_language[k][rng.integers(len(by_language[k]))] for k in label])
        for w, g, m, v in zip(weights, network.gradients(text, valid, label), mean, spread):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= RATE * (1 - 0.9 * step / STEPS) * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return network


def training_windows(docs: DataFrame, documents: int = DOCUMENTS_PER_LANGUAGE) -> tuple[list[str], list[str]]:
    """Text windows and their languages, from about ``documents`` documents of each language.

    ``docs`` holds ``doc_id``, ``text`` and ``lang``. A hash of the id chooses the
    documents, so the sample stays the same and its size does not grow with the table.
    """
    docs = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    shares = {r.lang: min(1.0, documents / r["count"]) for r in docs.groupBy("lang").count().collect()}
    if not shares:
        return [], []
    share = F.element_at(F.create_map(*[F.lit(x) for pair in shares.items() for x in pair]), F.col("lang"))
    chosen = docs.where(F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(1_000_000)) < share * 1_000_000)
    last = F.greatest(F.length("text") - WINDOW, F.lit(0)) + 1
    start = F.pmod(F.xxhash64("doc_id", "k"), last).cast("int") + 1
    rows = (chosen.withColumn("k", F.explode(F.sequence(F.lit(1), F.lit(WINDOWS_PER_DOCUMENT))))
            .select(F.substring("text", start, F.lit(WINDOW)).alias("window"), "lang").collect())
    rows.sort()
    return [r.window for r in rows], [r.lang for r in rows]


def has_letter(text: str | None) -> bool:
    return bool(text) and any(map(str.isalpha, text))


def predict(network: Network | None, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
    """Language and mean probability of every text; ``und`` and 0 if it is NULL or has no letter."""
    names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
    if network:
        total = np.zeros((len(texts), len(network.languages)))
        lettered = [(i, t.encode()) for i, t in enumerate(texts) if has_letter(t)]
        for rows, block in _blocks(lettered):
            text, valid, owner = windows(block)
            np.add.at(total, np.array(rows)[owner], (network.probabilities(text, valid) * valid).sum(1).T)
        for i, _ in lettered:
            best = int(total[i].argmax())
            names[i], scores[i] = network.languages[best], total[i][best] / total[i].sum()
    return names, scores


def identify(docs: DataFrame, network: Network | None) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score``, the mean probability of that language, of every row.

    Only ``text`` decides. ``und`` with score 0 stands for NULL texts, texts
    without a letter, and every text if there is no network.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = predict(shared.value, batch.column(1).to_pylist())
            yield pa.record_batch([batch.column(0), pa.array(names, pa.string()), pa.array(scores)],
                                  names=["doc_id", "lang_pred", "score"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(label, f"doc_id {key}, lang_pred string, score double")


def keep_identified(docs: DataFrame, network: Network | None) -> DataFrame:
    """The rows of ``docs`` whose text is in a learned language, with all their columns.

    What else is rejected depends on the network: one learned with ``reject`` knows noise and
    most unlearned languages, any other only texts without a letter. Texts with a letter stay if they have less than
    ``TELLING`` characters or a lower probability of being noise than ``SURE``, and without a network all of them do.
    """
    shared, text = docs.sparkSession.sparkContext.broadcast(network), docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(text).to_pylist()
            if shared.value is None:
                kept = [has_letter(t) for t in texts]
            else:
                kept = [name != UNKNOWN or has_letter(t) and (len(t) < TELLING or score < SURE)
                        for t, name, score in zip(texts, *predict(shared.value, texts))]
            yield batch.filter(pa.array(kept, pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def _blocks(texts: list[tuple[int, bytes]]) -> Iterator[tuple[list[int], list[bytes]]]:
    """Groups of whole texts, or parts of long ones, of about ``BLOCK_BYTES`` each."""
    rows, block, held = [], [], 0
    for row, text in texts:
        for at in range(0, len(text), BLOCK_BYTES):
            rows.append(row)
            block.append(text[at:at + BLOCK_BYTES])
            held += len(block[-1])
            if held >= BLOCK_BYTES:
                yield rows, block
                rows, block, held = [], [], 0
    if rows:
        yield rows, block


def held_out(doc_id: Column) -> Column:
    """The quarter of ids that training never sees: CRC-32 of the id as text leaves 2 modulo 4."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def learn(docs: DataFrame, reject: bool = False) -> Network | None:
    """A network for the languages of the rows that are not held out; None if none is labelled.

    With ``reject`` it also learns ``und``, from windows of all languages with their characters
    shuffled: these have the right letters, but in no language's order.
    """
    texts, labels = training_windows(docs.where(~held_out(F.col("doc_id"))))
    if reject and texts:
        rng, languages = np.random.default_rng(9), len(set(labels))
        noise = ["".join(rng.permutation(list(t))) for t in texts[::languages] if t]
        texts, labels = texts + noise, labels + [UNKNOWN] * len(noise)
    return train(texts, labels) if texts else None
