"""Quality scores from a small convolutional network over bytes, in numpy.

Learned filters look at 16-byte chunks that overlap by half and together cover
the whole document.  Each filter's strongest response anywhere in the document
counts, and one logistic unit combines them into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwise.llm.text_arrays import slices, utf8
from ledgerwise.session import checkpoint_root

SAMPLE_LABELS = 3_000  # labelled documents that the network is trained on, chosen by hash
SAMPLE_BYTES = 64 << 20  # and of so much text; the one that passes this bound is the last
CHUNK, STEP = 16, 8
EMBEDDING, FILTERS = 6, 24
EPOCHS, BATCH_TEXTS, RATE = 8, 32, 0.01
GOOD_SCORE = 0.7
_SCORED_BYTES = 1 << 18
_PART_ROWS = 1 << 15  # half-chunks whose responses are held at once, however long a text is


def chunks(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Half-chunks of all texts, one row each, and each text's first row.

    Byte 0 pads every text to whole half-chunks, at least two; a chunk is a row and the next.
    """
    rows = np.maximum(-(-np.diff(offsets) // STEP), 2)
    first = np.append(0, np.cumsum(rows))
    out = np.zeros(int(first[-1]) * STEP, np.uint8)
    out[np.arange(len(data)) + np.repeat(first[:-1] * STEP - offsets[:-1], np.diff(offsets))] = data
    return out.reshape(-1, STEP), first


@dataclass
class ByteNetwork:
    embedding: np.ndarray  # byte -> features
    filters: np.ndarray  # features of a chunk -> responses
    bias: np.ndarray
    weights: np.ndarray
    offset: np.ndarray

    @classmethod
    def fresh(cls, prior: float) -> ByteNetwork:
        random = np.random.default_rng(7)
        normal = lambda *shape: random.standard_normal(shape).astype(np.float32)
        return cls(normal(256, EMBEDDING), normal(CHUNK * EMBEDDING, FILTERS) / np.float32((CHUNK * EMBEDDING) ** 0.5),
                   np.zeros(FILTERS, np.float32), normal(FILTERS) * np.float32(0.1),
                   np.array([np.log(prior / (1 - prior))], np.float32))

    def strongest(self, rows: np.ndarray, first: np.ndarray, where: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's strongest response in each text and, if asked, the row where its chunk begins."""
        half = STEP * EMBEDDING
        best = np.full((len(first) - 1, FILTERS), -np.inf, self.filters.dtype)
        at = np.zeros(best.shape, np.int64)
        for begin in range(0, len(rows) - 1, _PART_ROWS):
            features = self.embedding[rows[begin:begin + _PART_ROWS + 1]].reshape(-1, half)
            responses = features[:-1] @ self.filters[:half] + features[1:] @ self.filters[half:]
            end = begin + len(responses)
            low, high = np.searchsorted(first, begin, side="right") - 1, np.searchsorted(first[:-1], end)
            last = first[low + 1:high + 1] - 1  # the last row of a text begins no chunk
            responses[last[last < end] - begin] = -np.inf
            starts = np.maximum(first[low:high], begin) - begin
            here = np.maximum.reduceat(responses, starts, axis=0)
            if where:
                ends = np.append(starts[1:], len(responses))
                row = np.stack([begin + i + responses[i:j].argmax(axis=0) for i, j in zip(starts, ends)])
                at[low:high] = np.where(here > best[low:high], row, at[low:high])
            best[low:high] = np.maximum(best[low:high], here)
        return best, at

    def forward(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Logits."""
        return np.maximum(self.strongest(*chunks(data, offsets))[0] + self.bias, 0) @ self.weights + self.offset[0]

    def gradient(self, data: np.ndarray, offsets: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Of the mean logistic loss; only each filter's strongest chunk in each text takes part."""
        rows, first = chunks(data, offsets)
        strongest, at = self.strongest(rows, first, where=True)
        pooled = np.maximum(strongest + self.bias, 0)
        logits = pooled @ self.weights + self.offset[0]
        error = ((1 / (1 + np.exp(-logits))) - labels).astype(np.float32) / len(labels)
        back = np.outer(error, self.weights) * (pooled > 0)
        chosen = np.concatenate((rows[at], rows[at + 1]), axis=2)
        inputs = self.embedding[chosen].reshape(*at.shape, CHUNK * EMBEDDING)
        filters = np.einsum("nfi,nf->if", inputs, back)
        embedding = np.zeros_like(self.embedding)
        np.add.at(embedding, chosen.ravel(), (back[:, :, None] * self.filters.T[None]).reshape(-1, EMBEDDING))
        return [embedding, filters, back.sum(axis=0), pooled.T @ error, error.sum(keepdims=True)]

    def score(self, column: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-self.forward(*utf8(column)).astype(np.float64)))


def train(texts: pa.Array, labels: np.ndarray) -> ByteNetwork:
    """A network fitted by Adam to texts labelled 1 (good) or 0."""
    network = ByteNetwork.fresh((labels.sum() + 1) / (len(labels) + 2))
    weights = [network.embedding, network.filters, network.bias, network.weights, network.offset]
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    random, step = np.random.default_rng(11), 0
    for _ in range(EPOCHS if len(labels) else 0):
        order = random.permutation(len(labels))
        for i in range(0, len(order), BATCH_TEXTS):
            chosen = order[i:i + BATCH_TEXTS]
            step += 1
            for w, m, s, g in zip(weights, mean, square, network.gradient(*utf8(texts.take(pa.array(chosen))), labels[chosen])):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                w -= RATE * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    return network


def learn_quality(docs: DataFrame, labels: DataFrame, usable: Column, sample: int = SAMPLE_LABELS) -> ByteNetwork:
    """A network from documents with a label in ``labels`` (doc_id, quality) for which ``usable`` holds.

    At most ``sample`` labelled documents, in order of a hash, reach the driver:
    whole ones of any length, up to ``SAMPLE_BYTES`` in total.  Without any,
    every score is one half.
    """
    checkpoint_root(docs.sparkSession)
    chosen = (
        labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").where(usable)
        .select(F.xxhash64("doc_id").alias("place"), "doc_id", F.col("quality").cast("int").alias("quality"))
        .orderBy("place", "doc_id").limit(sample)
    )
    examples = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").checkpoint()
    sizes = examples.select("place", F.coalesce(F.octet_length("text"), F.lit(0)).alias("size")).toArrow().sort_by("place")
    within = np.cumsum(sizes["size"].to_numpy()) < SAMPLE_BYTES
    if not within.all():
        examples = examples.where(F.col("place") <= sizes["place"][int(within.sum())].as_py())
    examples = examples.select("doc_id", "text", "quality").toArrow().sort_by("doc_id").combine_chunks()
    texts = examples["text"].combine_chunks() if len(examples) else pa.array([], pa.string())
    return train(texts, examples["quality"].to_numpy().astype(np.float32))


def quality_scores(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """``doc_id, score, predicted`` for every row of ``docs``; good from a score of 0.7 on.

    A null text counts as empty, a repeated row is scored again, and a text of
    any length is looked at whole, a part at a time.
    """

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, limit=_SCORED_BYTES):
                score = network.score(part["text"])
                yield pa.record_batch([part["doc_id"], pa.array(score), pa.array((score >= GOOD_SCORE).astype(np.int32))],
                                      ["doc_id", "score", "predicted"])

    return docs.select("doc_id", "text").mapInArrow(scored, "doc_id bigint, score double, predicted int")
