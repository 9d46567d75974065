"""Language identification with a small convolutional network over bytes.

Filters of several widths run over byte embeddings, each filter's maximum over
a window is kept, and a softmax layer gives the languages' probabilities. The
network is trained with NumPy on a bounded sample of labelled texts and
applied to all fixed-length windows of every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescope.llm.words import Texts, slices

WINDOW_BYTES = 256
WIDTHS = (2, 3, 4)
FILTERS_PER_WIDTH = 8
EMBEDDING = 8
SAMPLE_TEXTS = 500
SAMPLE_WINDOWS = 4
UNKNOWN = "und"


@dataclass
class ByteNet:
    """The weights; ``labels`` names the outputs."""

    labels: list[str]
    embedding: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    @staticmethod
    def new(labels: list[str], seed: int = 0) -> ByteNet:
        rng = np.random.default_rng(seed)
        filters = rng.normal(0, 0.2, (max(WIDTHS) * EMBEDDING, FILTERS_PER_WIDTH * len(WIDTHS)))
        values = (rng.normal(0, 0.5, (256, EMBEDDING)), filters * _mask(), np.zeros(filters.shape[1]),
                  rng.normal(0, 0.2, (filters.shape[1], len(labels))), np.zeros(len(labels)))
        return ByteNet(labels, *(v.astype(np.float32) for v in values))

    def pooled(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Largest response of each filter in each window, where it lies, and the bytes under every position."""
        under = np.lib.stride_tricks.sliding_window_view(windows, max(WIDTHS), axis=1)
        inputs = self.embedding[under].reshape(-1, max(WIDTHS) * EMBEDDING)
        responses = (inputs @ self.filters).reshape(*under.shape[:2], -1)
        return np.maximum(responses.max(axis=1) + self.bias, 0), responses, under

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        return _softmax(self.pooled(windows)[0] @ self.out + self.out_bias)

    def fit(self, windows: np.ndarray, targets: np.ndarray, epochs: int = 8, batch: int = 64, rate: float = 4e-3, seed: int = 0) -> None:
        """Minimise the cross-entropy with Adam."""
        rng = np.random.default_rng(seed)
        weights = [self.embedding, self.filters, self.bias, self.out, self.out_bias]
        means, squares, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
        for _ in range(epochs):
            order = rng.permutation(len(windows))
            for begin in range(0, len(order), batch):
                some = order[begin : begin + batch]
                hidden, responses, under = self.pooled(windows[some])
                error = _softmax(hidden @ self.out + self.out_bias)
                error[np.arange(len(some)), targets[some]] -= 1
                error /= len(some)
                back = (error @ self.out.T) * (hidden > 0)
                best = under[np.arange(len(some))[:, None], responses.argmax(axis=1)]  # window, filter, byte
                inputs = self.embedding[best].reshape(*best.shape[:2], -1)
                slopes = np.zeros_like(self.embedding)
                np.add.at(slopes, best, (back[:, :, None] * self.filters.T).reshape(*best.shape, EMBEDDING))
                gradients = [slopes, np.einsum("wfi,wf->if", inputs, back) * _mask(), back.sum(axis=0), hidden.T @ error, error.sum(axis=0)]
                step += 1
                for w, g, m, s in zip(weights, gradients, means, squares):
                    m += 0.1 * (g - m)
                    s += 0.001 * (g * g - s)
                    w -= (rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)).astype(np.float32)


def _mask() -> np.ndarray:
    """Zero where a filter is narrower than the widest one."""
    widths = np.repeat(WIDTHS, FILTERS_PER_WIDTH)
    return (np.repeat(np.arange(max(WIDTHS)), EMBEDDING)[:, None] < widths).astype(np.float32)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def _windows(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts cut into windows (zeros fill the last), each window's text and its number of bytes."""
    size = texts.end - texts.begin
    count = -(-size // WINDOW_BYTES)
    owner = np.repeat(np.arange(len(texts)), count)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    begin = texts.begin[owner] + within * WINDOW_BYTES
    length = np.minimum(WINDOW_BYTES, texts.end[owner] - begin)
    steps = np.arange(WINDOW_BYTES)
    data = np.append(texts.data, np.uint8(0))
    return np.where(steps < length[:, None], data[np.minimum(begin[:, None] + steps, len(texts.data))], 0).astype(np.uint8), owner, length


def _sample(docs: DataFrame, training: Column, label: str, texts_per_label: int) -> DataFrame:
    """Windows from anywhere in the texts of a bounded number of rows per label, chosen by a hash of the row."""
    order = Window.partitionBy("label").orderBy("draw")
    rows = docs.where(training & F.col(label).isNotNull() & (F.length(F.col("text").cast("string")) > 0)).select(
        F.col(label).cast("string").alias("label"), F.col("text").cast("string").alias("text"), F.xxhash64("text").alias("draw"))
    chosen = rows.select("label", "draw").distinct().withColumn("n", F.row_number().over(order)).where(F.col("n") <= texts_per_label)
    span = F.greatest(F.length("text") - WINDOW_BYTES, F.lit(0)) + 1
    places = F.transform(F.sequence(F.lit(1), F.lit(SAMPLE_WINDOWS)), lambda k: F.substring("text", F.pmod(F.xxhash64("draw", k), span).cast("int") + 1, F.lit(WINDOW_BYTES)))
    return rows.join(F.broadcast(chosen), ["label", "draw"]).dropDuplicates(["label", "draw"]).select("label", "draw", F.explode(places).alias("text"))


def train(docs: DataFrame, training: Column, label: str = "lang", texts_per_label: int = SAMPLE_TEXTS) -> ByteNet | None:
    """Fit a network on labelled rows where ``training`` holds; None if there are none.

    At most ``texts_per_label`` texts of each label are used, four windows of
    each. A short piece of every window is learned too, for short texts.
    """
    table = _sample(docs, training, label, texts_per_label).toPandas().sort_values(["label", "draw", "text"])
    if table.empty:
        return None
    labels = sorted(table["label"].unique())
    rng = np.random.default_rng(0)
    pieces = [t[(at := int(rng.integers(0, max(1, len(t) - 8)))) : at + int(rng.integers(8, 64))] for t in table["text"]]
    windows, owner, _ = _windows(Texts(pa.array([*table["text"], *pieces]), lower=True))
    targets = np.tile(np.searchsorted(labels, table["label"]), 2)[owner]
    net = ByteNet.new(labels)
    net.fit(windows, targets)
    return net


def _predict(net):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = net.value
        for batch in (part for whole in batches for part in slices(whole)):
            total = np.zeros((batch.num_rows, len(model.labels) if model else 1))
            size = np.zeros(batch.num_rows)
            if model:
                windows, owner, length = _windows(Texts(batch.column("text"), lower=True))
                for begin in range(0, len(windows), 128):
                    part = slice(begin, begin + 128)
                    np.add.at(total, owner[part], model.probabilities(windows[part]) * length[part, None])
                np.add.at(size, owner, length)
            best = total.argmax(axis=1)
            lettered = np.array([bool(model) and any(map(str.isalpha, t)) for t in batch.column("text").to_pylist()], bool)
            names = [model.labels[b] if known else UNKNOWN for b, known in zip(best, lettered)]
            scores = np.where(lettered, total[np.arange(len(best)), best] / np.maximum(size, 1), 0.0)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names, pa.string()), pa.array(np.clip(scores, 0, 1))],
                                             ["doc_id", "lang_pred", "score"])

    return run


def predict(docs: DataFrame, net: ByteNet | None) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (mean probability over the text's windows) for every row.

    Texts that are null or have no letter get ``und`` and 0, as all texts do
    without a network. Repeated rows get equal results; no rows give no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(net)
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _predict(shared), "doc_id long, lang_pred string, score double")
