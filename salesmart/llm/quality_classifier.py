"""Text quality from a small convolutional network over bytes, in numpy.

Filters of a few bytes slide over the whole text.  Each filter is stored as one
weight per position and byte value, so its response is a sum of table look-ups.
The strongest responses of every chunk (chunks overlap by half) are averaged
over the document and combined into one probability.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.language_id import held_out
from salesmart.llm.tables import read_table, texts_of, whole_text

#: Bytes that a filter sees, number of filters, and bytes in half a chunk.
WIDTH, FILTERS, HALF = 6, 12, 128


def _halves(text: bytes) -> np.ndarray:
    """The text as rows of ``HALF`` positions, each row followed by the bytes its last filters see; padded with 0."""
    rows = max(1, -(-len(text) // HALF))
    padded = np.zeros(rows * HALF + WIDTH - 1, np.uint8)
    padded[:len(text)] = np.frombuffer(text, np.uint8)
    return np.lib.stride_tricks.sliding_window_view(padded, HALF + WIDTH - 1)[::HALF]


@dataclass
class ByteNetwork:
    """Weights: ``filters`` by (position, byte, filter), ``output`` by filter, and their offsets."""

    filters: np.ndarray
    offsets: np.ndarray
    output: np.ndarray
    bias: float

    def responses(self, halves: np.ndarray) -> np.ndarray:
        """Each filter's response at each position of each half chunk."""
        total = self.filters[0][halves[:, :HALF]]
        for i in range(1, WIDTH):
            total += self.filters[i][halves[:, i:i + HALF]]
        return total

    def score(self, text: bytes) -> float:
        """The probability that the text is of good quality."""
        halves = _halves(text)
        strongest = np.concatenate([self.responses(halves[at:at + 256]).max(axis=1) for at in range(0, len(halves), 256)])
        chunks = np.maximum(strongest[:-1], strongest[1:]) if len(strongest) > 1 else strongest
        features = np.maximum(chunks + self.offsets, 0).mean(axis=0, dtype=np.float64)
        return float(1 / (1 + np.exp(-np.clip(features @ self.output + self.bias, -30, 30))))


def train_network(texts: Sequence[bytes], labels: Sequence[int], epochs: int = 8, batch: int = 32,
                  rate: float = 0.02, seed: int = 3) -> ByteNetwork:
    """Fit the network by gradient descent with momentum and scaled steps (Adam); always the same for the same input.

    Without texts the network scores everything 0.5.
    """
    if not len(texts):
        return ByteNetwork(np.zeros((WIDTH, 256, FILTERS), np.float32), np.zeros(FILTERS, np.float32), np.zeros(FILTERS), 0.0)
    random = np.random.default_rng(seed)
    net = ByteNetwork(random.normal(0, 0.1, (WIDTH, 256, FILTERS)).astype(np.float32), np.zeros(FILTERS, np.float32),
                      random.normal(0, 0.5, FILTERS), 0.0)
    halves = [_halves(text) for text in texts]
    wanted = np.asarray(labels, np.float64)
    moments = {name: (0.0, 0.0) for name in ("filters", "offsets", "output", "bias")}
    step = 0
    for _ in range(epochs):
        order = random.permutation(len(texts))
        for some in np.array_split(order, max(1, len(order) // batch)):
            slopes = _slopes(net, [halves[i] for i in some], wanted[some])
            step += 1
            for name, slope in slopes.items():
                first, second = moments[name]
                first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope * slope
                moments[name] = first, second
                change = rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
                setattr(net, name, getattr(net, name) - change)
        net.filters = net.filters.astype(np.float32)
    return net


def _slopes(net: ByteNetwork, documents: list[np.ndarray], wanted: np.ndarray) -> dict[str, np.ndarray]:
    """Gradient of the mean log loss; only the strongest position of a chunk passes any on to its filter."""
    rows = np.concatenate(documents)
    responses = net.responses(rows)
    at = responses.argmax(axis=1)
    strongest = np.take_along_axis(responses, at[:, None], axis=1)[:, 0]
    counts = np.array([len(d) for d in documents])
    ends = np.cumsum(counts)
    # The second half of each chunk is the next row, or the same one at a document's end.
    following = np.arange(len(rows)) + 1
    following[ends - 1] = ends - 1
    chunk_counts = np.maximum(counts - 1, 1)
    is_chunk = np.ones(len(rows), bool)
    is_chunk[(ends - 1)[counts > 1]] = False
    chunks = np.flatnonzero(is_chunk)
    of = np.repeat(np.arange(len(documents)), chunk_counts)
    source = np.where(strongest[chunks] >= strongest[following[chunks]], chunks[:, None], following[chunks][:, None])
    value = np.take_along_axis(strongest, source, axis=0) + net.offsets
    features = np.zeros((len(documents), FILTERS))
    np.add.at(features, of, np.maximum(value, 0) / chunk_counts[of][:, None])
    error = (1 / (1 + np.exp(-np.clip(features @ net.output + net.bias, -30, 30))) - wanted) / len(documents)
    back = (error / chunk_counts)[of][:, None] * net.output * (value > 0)
    filters = np.zeros((WIDTH, 256, FILTERS))
    column = np.broadcast_to(np.arange(FILTERS), source.shape)
    position = at[source, column]
    for i in range(WIDTH):
        np.add.at(filters[i], (rows[source, position + i], column), back)
    return {"filters": filters, "offsets": back.sum(axis=0), "output": error @ features, "bias": error.sum()}


def learn_quality(documents: DataFrame, labels: DataFrame, per_label: int = 600, longest: int = 8_000) -> ByteNetwork:
    """Train on up to ``per_label`` texts of each quality label, none over ``longest`` characters.

    The texts are those whose ``doc_id`` has the smallest hash.  Rows without a
    label are not learned from; without any text to learn from every score is
    0.5, so that no document is rejected.
    """
    marked = [labels.filter(F.col("quality") == value).select("doc_id", "quality").distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label) for value in (0, 1)]
    chosen = F.broadcast(marked[0].unionByName(marked[1]))
    rows = (documents.select("doc_id", whole_text().alias("text")).filter(F.char_length("text") <= longest)
            .join(chosen, "doc_id").orderBy("doc_id").collect())
    return train_network([row["text"].encode() for row in rows], [row["quality"] for row in rows])


def quality_scorer(spark: SparkSession, network: ByteNetwork) -> Callable[[Column], Column]:
    """A column function that scores whole texts, none of them NULL."""
    shared = spark.sparkContext.broadcast(network)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([shared.value.score(text.encode()) for text in texts], dtype="float64")

    return score


def score_quality(documents: DataFrame, network: ByteNetwork) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher is better) and ``predicted`` (1 from 0.5 on) of every document.

    Only the whole text counts.  NULL and empty texts are scored like a text of
    zero bytes, equal texts get equal scores, an empty table gives an empty
    result, and columns other than ``doc_id`` and ``text`` are ignored.
    """
    score = quality_scorer(documents.sparkSession, network)
    return (texts_of(documents).select("doc_id", score("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; a third of the labels is held out from learning."""
    documents = read_table(spark, tables_dir, "documents")
    fold = held_out(3, 1)
    network = learn_quality(documents, read_table(spark, tables_dir, "labels").filter(~fold))
    return score_quality(documents, network).select("doc_id", fold.alias("held_out"), "score", "predicted")
