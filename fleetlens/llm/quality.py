"""Text quality by a small convolutional network over bytes.

A text's bytes are cut into overlapping chunks that cover it to its end. Learned
filters of six bytes run over each chunk, every other byte; each filter's
highest value in the chunk goes into the chunk's vote, and the votes' mean gives
the text's probability of being good.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.labelled import held_out, training_sample

CHUNK = 256
STEP = 224
FILTERS = 24
#: A filter spans three steps of two bytes, each of 16 bits.
SPAN, BITS = 3, 16
BATCH_CHUNKS = 1024
TRAINING_CHUNKS = 4
#: A small sample is gone through more often, for so many steps at least.
LEAST_STEPS = 400


def cut_chunks(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The chunks of some texts and the text of each. The last chunk ends with its text;
    short texts are filled up with zeros."""
    raw = [(t or "").encode("utf-8", "surrogatepass").ljust(CHUNK, b"\0") for t in texts]
    size = np.array([len(r) for r in raw])
    count = -(-(size - CHUNK) // STEP) + 1
    of = np.repeat(np.arange(len(raw)), count)
    within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    start = np.minimum(within * STEP, (size - CHUNK)[of]) + (np.cumsum(size) - size)[of]
    return np.lib.stride_tricks.sliding_window_view(np.frombuffer(b"".join(raw), np.uint8), CHUNK)[start], of


def _bits(chunks: np.ndarray) -> np.ndarray:
    """Chunks as steps of two bytes with a value of 1 or -1 for each bit."""
    return np.unpackbits(chunks, axis=1).reshape(len(chunks), -1, BITS).astype(np.float32) * 2 - 1


@dataclass
class QualityModel:
    filters: np.ndarray
    offset: np.ndarray
    vote: np.ndarray
    bias: np.ndarray

    def respond(self, bits: np.ndarray) -> np.ndarray:
        """Every filter's value at every step."""
        parts = (bits.reshape(-1, BITS) @ self.filters).reshape(len(bits), -1, SPAN, FILTERS)
        n = parts.shape[1] - SPAN + 1
        return sum(parts[:, k:k + n, k] for k in range(SPAN))

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Probabilities that texts are good."""
        out = []
        for at in range(0, len(texts), 100):
            chunks, of = cut_chunks(texts[at:at + 100])
            votes = [np.maximum(self.respond(_bits(chunks[i:i + BATCH_CHUNKS])).max(axis=1) + self.offset, 0)
                     @ self.vote + self.bias for i in range(0, len(chunks), BATCH_CHUNKS)]
            out.append(np.bincount(of, np.concatenate(votes)) / np.bincount(of))
        return 1 / (1 + np.exp(-np.clip(np.concatenate(out), -30, 30))) if out else np.zeros(0)


def train_quality(sample: pd.DataFrame, epochs: int = 12, rate: float = 0.01) -> QualityModel:
    """Learn from (text, label), by Adam on the log loss of a few chunks of each text.
    Both classes weigh the same. With no text, or texts of one class only, every
    text scores one half, or near that class."""
    rng = np.random.default_rng(0)
    model = QualityModel(rng.normal(0, 0.2, (BITS, SPAN * FILTERS)).astype(np.float32), np.zeros(FILTERS, np.float32),
                         rng.normal(0, 0.2, FILTERS).astype(np.float32), np.zeros(1, np.float32))
    if not len(sample):
        model.vote[:] = 0
        return model
    chunks, of = cut_chunks(list(sample["text"]))
    order = rng.permutation(len(of))
    rank = pd.Series(of[order]).groupby(of[order]).cumcount().to_numpy()
    order = order[rank < TRAINING_CHUNKS]
    chunks, good = chunks[order], sample["label"].to_numpy(np.float32)[of[order]]
    weight = np.where(good == 1, 0.5 / max(1, good.sum()), 0.5 / max(1, (1 - good).sum())).astype(np.float32) * len(good)
    params = [model.filters, model.offset, model.vote, model.bias]
    first, second, step = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params], 0
    epochs = max(epochs, -(-LEAST_STEPS // max(1, len(good) // 128)))
    for epoch in range(epochs):
        for part in np.array_split(rng.permutation(len(good)), max(1, len(good) // 128)):
            bits = _bits(chunks[part])
            found = model.respond(bits)
            at = found.argmax(axis=1)
            top = np.take_along_axis(found, at[:, None], 1)[:, 0] + model.offset
            seen = np.maximum(top, 0)
            wrong = (1 / (1 + np.exp(-(seen @ model.vote + model.bias))) - good[part]) * weight[part] / len(part)
            back = wrong[:, None] * model.vote * (top > 0)
            # Only the step with a filter's highest value has a share in the loss.
            near = [np.einsum("nf,nfb->bf", back, bits[np.arange(len(part))[:, None], at + k]) for k in range(SPAN)]
            step += 1
            for p, g, m, v in zip(params, (np.hstack(near), back.sum(0), wrong @ seen, wrong.sum(keepdims=True)), first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= rate * (1 - epoch / epochs) * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return model


def quality_by_document(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score (0 to 1, higher is better) and predicted (1 from a score of
    0.3) of every document, by a network trained on a bounded sample of the labelled
    documents that aren't held out. Whole texts are scored; null texts as empty ones."""
    model = train_quality(training_sample(docs, labels, "quality"))
    score = F.pandas_udf(lambda texts: pd.Series(model.scores(list(texts))), "double")
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.3).cast("int"))
