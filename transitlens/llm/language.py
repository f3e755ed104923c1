"""Language identification by a byte convolutional network trained in numpy.

Texts are cut into windows of fixed length. Filters of several widths slide
over the bytes of a window, each keeps its largest response, and a softmax
layer turns these into language probabilities. A text's prediction averages
all its windows, weighted by their length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlens.llm.texthash import text_blocks

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 12
SAMPLE_DOCUMENTS = 4_000
SAMPLE_WINDOWS = 6
EPOCHS = 6
UNDETERMINED = "und"

_INPUT = np.arange(256)
_INPUT[ord("A") : ord("Z") + 1] += 32


@dataclass
class ByteNetwork:
    """``filters[k]`` holds what the byte at offset ``k`` adds to each filter of a width above ``k``."""

    languages: list[str]
    filters: list[np.ndarray]
    dense: np.ndarray
    bias: np.ndarray

    def responses(self, windows: np.ndarray) -> np.ndarray:
        """Every filter's response at every position, the widest filters first."""
        span = WINDOW - max(WIDTHS) + 1
        total = self.filters[0][windows[:, :span]]
        for k in range(1, len(self.filters)):
            part = self.filters[k]
            total[:, :, : part.shape[1]] += part[windows[:, k : span + k]]
        return total

    def probabilities(self, pooled: np.ndarray) -> np.ndarray:
        logits = np.tanh(pooled) @ self.dense + self.bias
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)


def cut_windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows cut into windows padded with zero bytes: inputs, row and length of each."""
    number = -(-np.diff(offsets) // WINDOW)
    row = np.repeat(np.arange(len(number)), number)
    start = offsets[row] + WINDOW * (np.arange(len(row)) - np.repeat(np.cumsum(number) - number, number))
    length = np.minimum(offsets[row + 1] - start, WINDOW)
    padded = np.concatenate([data, np.zeros(WINDOW, np.uint8)])
    windows = padded[start[:, None] + np.arange(WINDOW)]
    windows[np.arange(WINDOW) >= length[:, None]] = 0
    return _INPUT[windows], row, length


def train(windows: np.ndarray, labels: np.ndarray, languages: list[str], seed: int = 0) -> ByteNetwork:
    """Fit the network by AdaGrad on ``windows`` (inputs as ``cut_windows`` gives them)."""
    rng = np.random.default_rng(seed)
    shapes = [(256, FILTERS * sum(w > k for w in WIDTHS)) for k in range(max(WIDTHS))]
    model = ByteNetwork(
        languages,
        [rng.normal(0, 0.1, s).astype(np.float32) for s in shapes],
        rng.normal(0, 0.1, (shapes[0][1], len(languages))).astype(np.float32),
        np.zeros(len(languages), np.float32),
    )
    parameters = [*model.filters, model.dense, model.bias]
    squares = [np.full_like(p, 1e-6) for p in parameters]
    for _ in range(EPOCHS):
        order = rng.permutation(len(windows))
        for at in range(0, len(order), 64):
            batch, truth = windows[order[at : at + 64]].copy(), labels[order[at : at + 64]]
            short = rng.random(len(batch)) < 0.3
            cut = np.where(short, rng.integers(12, WINDOW, len(batch)), WINDOW)
            batch[np.arange(WINDOW) >= cut[:, None]] = 0
            response = model.responses(batch)
            best = response.argmax(axis=1)
            pooled = np.take_along_axis(response, best[:, None, :], 1)[:, 0]
            error = model.probabilities(pooled)
            error[np.arange(len(truth)), truth] -= 1
            error /= len(truth)
            active = np.tanh(pooled)
            back = (error @ model.dense.T) * (1 - active**2)
            gradients = [np.zeros_like(p) for p in model.filters]
            for k, gradient in enumerate(gradients):
                n = gradient.shape[1]
                byte = np.take_along_axis(batch, best[:, :n] + k, 1)
                np.add.at(gradient, (byte, np.arange(n)), back[:, :n])
            gradients += [active.T @ error, error.sum(axis=0)]
            for p, g, s in zip(parameters, gradients, squares, strict=True):
                s += g * g
                p -= 0.05 * g / np.sqrt(s)
    return model


def fit_language_model(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang"
) -> ByteNetwork:
    """Train on the labelled rows of ``docs``.

    At most ``SAMPLE_DOCUMENTS`` rows, picked by a hash of their id, give at
    most ``SAMPLE_WINDOWS`` evenly spaced windows each. Rows with a NULL label
    or without text are left out; without any others the network knows no language.
    """

    def windows(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            out = []
            for _, data, offsets in text_blocks(column):
                for a, b in zip(offsets[:-1], offsets[1:], strict=True):
                    starts = np.unique(np.linspace(a, max(a, b - WINDOW), SAMPLE_WINDOWS).astype(np.int64))
                    out.append([data[s : min(s + WINDOW, b)].tobytes() for s in starts])
            yield pa.array(out, pa.list_(pa.binary()))

    labelled = (
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
        .where("lang IS NOT NULL AND length(text) > 0")
        .withColumn("draw", F.xxhash64("id"))
    )
    # Only rows in the lowest share of the hashes can be picked; a share that proves too small is widened.
    total = labelled.count()
    share, rows = 2 * SAMPLE_DOCUMENTS / max(total, 1), []
    while len(rows) < min(total, SAMPLE_DOCUMENTS):
        highest = min(int(share * 2**64) - 2**63, 2**63 - 1)
        rows = (
            labelled.where(F.col("draw") <= F.lit(highest).cast("long"))
            .select("lang", "draw", F.arrow_udf(windows, "array<binary>")("text").alias("windows"))
            .orderBy("draw", "lang", "windows")
            .limit(SAMPLE_DOCUMENTS)
            .collect()
        )
        share *= 64
    if not rows:
        return ByteNetwork([], [], np.zeros((0, 0), np.float32), np.zeros(0, np.float32))
    languages = sorted({r["lang"] for r in rows})
    pieces = [(bytes(w), languages.index(r["lang"])) for r in rows for w in r["windows"]]
    data = np.frombuffer(b"".join(p for p, _ in pieces), np.uint8)
    inputs, row, _ = cut_windows(data, np.cumsum([0, *(len(p) for p, _ in pieces)]))
    return train(inputs, np.array([label for _, label in pieces])[row], languages)


def predict_language(model: ByteNetwork, text: Column) -> Column:
    """``struct<lang string, score double>`` of a text column.

    ``lang`` is the likeliest of the learned languages and ``score`` its mean
    probability over the whole text. Texts that are NULL or hold no letter are
    ``und`` with score 0, and so are all if the network knows no language.
    """

    def run(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = pa.array(model.languages, pa.string())
        for column in texts:
            best, score = [], []
            for _, data, offsets in text_blocks(column, 1 << 18):
                total = np.zeros((len(offsets) - 1, len(model.languages)))
                inputs, row, length = cut_windows(data, offsets)
                for at in range(0, len(inputs), 64):
                    part = slice(at, at + 64)
                    shares = model.probabilities(model.responses(inputs[part]).max(axis=1))
                    np.add.at(total, row[part], shares * length[part, None])
                total /= np.maximum(np.diff(offsets), 1)[:, None]
                best.append(total.argmax(axis=1))
                score.append(np.minimum(total.max(axis=1), 1.0))
            yield pa.StructArray.from_arrays(
                [names.take(pa.array(np.concatenate([[], *best]).astype(np.int64))), pa.array(np.concatenate([[], *score]))],
                ["lang", "score"],
            )

    unknown = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    if not model.languages:
        return unknown
    found = F.arrow_udf(run, "struct<lang: string, score: double>")(text)
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), found).otherwise(unknown)
