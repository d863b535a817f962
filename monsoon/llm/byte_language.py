"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads a text in windows of bytes, forwards and backwards, and gives every byte a
probability for each language; a document's probabilities are the means over its bytes. It is
trained in numpy by backpropagation through time on a bounded sample of labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monsoon.llm import textbytes as tb
from monsoon.sources.tables import read_table

#: Labelled documents that the network learns from, at most.
LEARN_DOCS = 3000
#: Longer texts are left out of learning, which bounds what it holds in memory.
LEARN_BYTES = 100_000
HIDDEN = 6
WINDOW = 32
BATCH = 256
STEPS = 300
RATE = 0.02
UNKNOWN = "und"


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _run(inputs: np.ndarray, recurrent: np.ndarray, windows: np.ndarray, keep: bool) -> tuple[np.ndarray, list]:
    """States after each byte of ``windows`` (time, window) as (time, unit, window) and, if kept,
    what backpropagation needs."""
    steps, n = windows.shape
    h = recurrent.shape[0]
    inputs, to_gates, to_fresh = (np.ascontiguousarray(x.T) for x in (inputs, recurrent[:, : 2 * h], recurrent[:, 2 * h :]))
    states = np.empty((steps, h, n), dtype=np.float32)
    last, trace = np.zeros((h, n), dtype=np.float32), []
    for t in range(steps):
        given = inputs.take(windows[t], axis=1)
        gates = _sigmoid(given[: 2 * h] + to_gates @ last)
        update, reset = gates[:h], gates[h:]
        fresh = np.tanh(given[2 * h :] + to_fresh @ (reset * last))
        if keep:
            trace.append((last, update, reset, fresh))
        last = np.add(last, update * (fresh - last), out=states[t])
    return states, trace


def _back(recurrent: np.ndarray, windows: np.ndarray, trace: list, slopes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the input table and the recurrent weights, back through time."""
    h = recurrent.shape[0]
    on_inputs, on_recurrent = np.zeros((256, 3 * h), dtype=np.float32), np.zeros_like(recurrent)
    carried = np.zeros_like(trace[0][0])
    for t in range(len(trace) - 1, -1, -1):
        last, update, reset, fresh = trace[t]
        carried = carried + slopes[t]
        on_fresh = carried * update * (1 - fresh**2)
        on_update = carried * (fresh - last) * update * (1 - update)
        through = recurrent[:, 2 * h :] @ on_fresh
        on_gates = np.concatenate([on_update, through * last * reset * (1 - reset)])
        on_recurrent[:, : 2 * h] += last @ on_gates.T
        on_recurrent[:, 2 * h :] += (reset * last) @ on_fresh.T
        np.add.at(on_inputs, windows[t], np.concatenate([on_gates, on_fresh]).T)
        carried = carried * (1 - update) + through * reset + recurrent[:, : 2 * h] @ on_gates
    return on_inputs, on_recurrent


def _softmax(x: np.ndarray) -> np.ndarray:
    """Over the second axis. States lie between -1 and 1, so the exponents stay small."""
    x = np.exp(x)
    x /= x.sum(axis=1, keepdims=True)
    return x


@dataclass
class ByteNetwork:
    """Weights of both directions (input table and recurrent weights) and of the output."""

    languages: list[str]
    weights: list[np.ndarray]  # inputs and recurrent forwards, the same backwards, output, bias

    @classmethod
    def start(cls, languages: list[str], rng: np.random.Generator) -> ByteNetwork:
        draw = lambda *shape, scale: (rng.standard_normal(shape) * scale).astype(np.float32)
        one = lambda: [draw(256, 3 * HIDDEN, scale=0.3), draw(HIDDEN, 3 * HIDDEN, scale=HIDDEN**-0.5)]
        k = len(languages)
        return cls(languages, [*one(), *one(), draw(2 * HIDDEN, k, scale=0.3), np.zeros(k, np.float32)])

    def positions(self, windows: np.ndarray) -> np.ndarray:
        """Language probabilities of each byte of ``windows`` (time, window): (time, language,
        window)."""
        forth, _ = _run(*self.weights[:2], windows, keep=False)
        back, _ = _run(*self.weights[2:4], windows[::-1], keep=False)
        out, bias = self.weights[4:]
        return _softmax(out[:HIDDEN].T @ forth + out[HIDDEN:].T @ back[::-1] + bias[:, None])

    def gradients(self, windows: np.ndarray, target: np.ndarray) -> list[np.ndarray]:
        """Slope of the mean cross entropy over all bytes in each weight."""
        out, bias = self.weights[4:]
        forth, trace = _run(*self.weights[:2], windows, keep=True)
        back, back_trace = _run(*self.weights[2:4], windows[::-1], keep=True)
        states = np.concatenate([forth, back[::-1]], axis=1)
        error = _softmax(out.T @ states + bias[:, None])
        error[:, target, np.arange(len(target))] -= 1
        error /= windows.size
        slopes = out @ error
        return [
            *_back(self.weights[1], windows, trace, slopes[:, :HIDDEN]),
            *_back(self.weights[3], windows[::-1], back_trace, slopes[::-1, HIDDEN:]),
            np.einsum("tin,tkn->ik", states, error, optimize=True),
            error.sum(axis=(0, 2)),
        ]


def _windows(part: tb.Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows of each row, padded with spaces; which bytes are real; and the row of each window."""
    counts = -(-np.diff(part.offsets) // WINDOW)
    rows = np.repeat(np.arange(len(part)), counts)
    order = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = (part.offsets[rows] + order * WINDOW)[:, None] + np.arange(WINDOW)
    real = at < part.offsets[rows + 1][:, None]
    return np.where(real, part.data[np.minimum(at, max(len(part.data) - 1, 0))], 0x20), real, rows


def train(texts: list[str], languages: list[str], seed: int = 10) -> ByteNetwork:
    """Fit the network on windows of labelled texts, each language equally often."""
    rng = np.random.default_rng(seed)
    network = ByteNetwork.start(sorted(set(languages)), rng)
    windows, of = [], []
    for part in tb.text_slices(pc.utf8_lower(pa.array(texts, type=pa.string()))):
        found, real, rows = _windows(part)
        full = real.mean(axis=1) > 0.5
        windows.append(found[full])
        of.append(part.first + rows[full])
    windows, of = np.concatenate(windows), np.concatenate(of)
    label = np.searchsorted(network.languages, languages)[of]
    mine = [np.flatnonzero(label == k) for k in range(len(network.languages))]
    mine = [x for x in mine if len(x)]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in network.weights]
    for step in range(1, STEPS + 1 if mine else 1):
        chosen = np.concatenate([rng.choice(x, BATCH // len(mine) + 1) for x in mine])
        slopes = network.gradients(windows[chosen].T, label[chosen])
        size = max(1.0, np.sqrt(sum(float((g**2).sum()) for g in slopes)))
        rate = RATE * (1 - step / (STEPS + 1))
        for w, g, (mean, square) in zip(network.weights, slopes, moments):
            mean += 0.1 * (g / size - mean)
            square += 0.01 * ((g / size) ** 2 - square)
            w -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return network


def document_probabilities(network: ByteNetwork, part: tb.Slice) -> np.ndarray:
    """Mean language probabilities over the bytes of each row; zeros for an empty row."""
    out = np.zeros((len(part), len(network.languages)))
    windows, real, rows = _windows(part)
    step = 2048
    for i in range(0, len(rows), step):
        chances = network.positions(np.ascontiguousarray(windows[i : i + step].T))
        np.add.at(out, rows[i : i + step], np.einsum("tkn,nt->nk", chances, real[i : i + step].astype(np.float32)))
    return out / np.maximum(np.diff(part.offsets), 1)[:, None]


def predict_language(docs: DataFrame, network: ByteNetwork, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``language`` and ``score`` (its mean probability) of each document.

    A text that is null or holds no letter is ``und`` with score 0, as is every text if the network
    knows no language. Only the text is looked at; rows are judged one by one.
    """
    names = np.array([*network.languages, UNKNOWN], dtype=object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            letters = np.asarray(batch["letters"].fill_null(False))
            for part in tb.text_slices(pc.utf8_lower(batch["text"])):
                able = letters[part.first : part.first + len(part)] & bool(network.languages)
                chances = document_probabilities(network, part) if network.languages else np.zeros((len(part), 1))
                best = np.where(able, chances.argmax(axis=1), len(names) - 1)
                score = np.where(able, chances.max(axis=1), 0.0)
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].slice(part.first, len(part)), pa.array(names[best], type=pa.string()), pa.array(np.clip(score, 0, 1))],
                    ["id", "language", "score"],
                )

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), F.col(text_col).rlike(r"\p{L}").alias("letters"))
    return texts.mapInArrow(run, "id long, language string, score double")


def held_out(id_col: str) -> F.Column:
    """A quarter of the documents, by their id, is kept from training to measure accuracy."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def learn(docs: DataFrame) -> ByteNetwork:
    """Train on at most ``LEARN_DOCS`` labelled documents of at most ``LEARN_BYTES`` that are not
    held out, picked by a hash of their ids."""
    able = docs.where(~held_out("doc_id")).where("lang is not null and trim(text) <> ''")
    able = able.where(F.octet_length("text") <= LEARN_BYTES)
    chosen = able.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(LEARN_DOCS)  # ids first, texts after
    rows = able.join(F.broadcast(chosen.distinct()), "doc_id").select("doc_id", "lang", "text").collect()
    rows.sort(key=lambda r: r.doc_id)
    if not rows:
        return ByteNetwork([], [])
    return train([r.text for r in rows], [r.lang for r in rows])


def run_byte_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, and whether it was held out from training."""
    docs = read_table(spark, data_dir, "documents")
    found = predict_language(docs, learn(docs))
    return found.select(F.col("id").alias("doc_id"), held_out("id").alias("held_out"), F.col("language").alias("lang_pred"), "score")
