"""Text quality by a small convolutional network over bytes, in numpy.

Every byte becomes a short vector.  Learned filters look at chunks of eight bytes
that start at every second byte, so they overlap and cover the whole text.  Each
filter keeps its strongest answer anywhere in the text, and a small layer combines
these into one probability.  Only the chunk that gave the strongest answer passes a
gradient back, which makes training cheap.

The network trains on a bounded sample of labelled documents (``SAMPLE_ROWS`` of at
most ``SAMPLE_BYTES`` each) and scores every document whole.  Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.llm.tasks import map_batches
from orderlens.llm.words import slices
from orderlens.operators.lineage import cut_lineage

SAMPLE_ROWS = 5000
SAMPLE_BYTES = 16_000

CHUNK, STEP = 8, 2
BLOCK_BYTES = 1 << 20


def _padded(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts in one array of bytes, and for each its first chunk and the one after its last.

    Zeros fill the last chunk of a text.
    """
    lengths = np.array([max(CHUNK, len(x) + len(x) % STEP) for x in texts])
    joined = b"".join(x.ljust(n, b"\0") for x, n in zip(texts, lengths, strict=True))
    first = (np.cumsum(lengths) - lengths) // STEP
    return np.frombuffer(joined, np.uint8), first, first + (lengths - CHUNK) // STEP + 1


@dataclass
class ByteNetwork:
    """Weights of the network: bytes, filters, hidden layer and output."""

    width: int = 8
    filters: int = 32
    hidden: int = 16
    seed: int = 0
    weights: dict[str, np.ndarray] = field(default_factory=dict)

    def __post_init__(self):
        rng = np.random.default_rng(self.seed)
        shapes = {
            "bytes": (256, self.width),
            "filters": (CHUNK * self.width, self.filters),
            "filter_bias": (self.filters,),
            "hidden": (self.filters, self.hidden),
            "hidden_bias": (self.hidden,),
            "out": (self.hidden,),
            "out_bias": (1,),
        }
        for name, shape in shapes.items():
            scale = 0.0 if "bias" in name else 1.0 if name == "bytes" else shape[0] ** -0.5
            self.weights.setdefault(name, (scale * rng.standard_normal(shape)).astype(np.float32))

    def _answers(self, data: np.ndarray) -> np.ndarray:
        """The filters' answers to every chunk of ``data``."""
        vectors = self.weights["bytes"][data].reshape(-1, STEP * self.width)
        parts = self.weights["filters"].reshape(CHUNK // STEP, STEP * self.width, self.filters)
        chunks = len(vectors) - len(parts) + 1
        return sum(vectors[i : i + chunks] @ part for i, part in enumerate(parts))

    def strongest(self, text: bytes) -> np.ndarray:
        """Each filter's strongest answer in one text, block by block."""
        starts = range(0, max(1, len(text) - CHUNK + STEP), BLOCK_BYTES)
        blocks = (text[i : i + BLOCK_BYTES + CHUNK - STEP] for i in starts)
        return np.max([self._answers(_padded([block])[0]).max(axis=0) for block in blocks], axis=0)

    def _combine(self, strongest: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        w = self.weights
        pooled = np.maximum(strongest + w["filter_bias"], 0)
        hidden = np.maximum(pooled @ w["hidden"] + w["hidden_bias"], 0)
        odds = np.clip(hidden @ w["out"] + w["out_bias"], -30, 30).astype(np.float64)
        return pooled, hidden, 1 / (1 + np.exp(-odds))

    def score(self, texts: Sequence[bytes]) -> np.ndarray:
        """The probability of label 1 for each text."""
        found = np.empty((len(texts), self.filters), np.float32)
        short = [i for i, x in enumerate(texts) if len(x) <= BLOCK_BYTES // 16]
        for i in set(range(len(texts))).difference(short):
            found[i] = self.strongest(texts[i])
        while short:
            ends = np.cumsum([len(texts[i]) + CHUNK for i in short])
            now = short[: max(1, int(np.searchsorted(ends, BLOCK_BYTES // 4)))]
            data, first, after = _padded([texts[i] for i in now])
            edges = np.stack([first, after], axis=1).ravel()[:-1]
            found[now] = np.maximum.reduceat(self._answers(data), edges, axis=0)[::2]
            short = short[len(now) :]
        return self._combine(found)[2]

    def _gradients(self, texts: Sequence[bytes], labels: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        data, first, after = _padded(texts)
        answers = self._answers(data)
        where = np.array([a + answers[a:b].argmax(axis=0) for a, b in zip(first, after, strict=True)])
        pooled, hidden, p = self._combine(np.take_along_axis(answers, where, axis=0))
        out = ((p - labels) / len(texts)).astype(np.float32)
        to_hidden = np.outer(out, w["out"]) * (hidden > 0)
        to_filters = (to_hidden @ w["hidden"].T) * (pooled > 0)
        chunks = data[STEP * where[..., None] + np.arange(CHUNK)]  # texts, filters, bytes of a chunk
        inputs = w["bytes"][chunks].reshape(len(texts), self.filters, -1)
        to_bytes = np.zeros_like(w["bytes"])
        back = to_filters[..., None] * w["filters"].T
        np.add.at(to_bytes, chunks.ravel(), back.reshape(-1, self.width))
        return {
            "bytes": to_bytes,
            "filters": np.einsum("tf,tfi->if", to_filters, inputs),
            "filter_bias": to_filters.sum(axis=0),
            "hidden": pooled.T @ to_hidden,
            "hidden_bias": to_hidden.sum(axis=0),
            "out": hidden.T @ out,
            "out_bias": out.sum(keepdims=True),
        }

    def fit(self, texts: Sequence[bytes], labels: Sequence[int], epochs: int = 10, batch: int = 32, rate: float = 0.004) -> None:
        """Adam on the log loss, with a falling rate; batches follow the seed."""
        rng, labels = np.random.default_rng(self.seed), np.asarray(labels, np.float64)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        steps = epochs * -(-len(texts) // batch)
        step = 0
        for _ in range(epochs):
            order = rng.permutation(len(texts))
            for i in range(0, len(order), batch):
                now, step = order[i : i + batch], step + 1
                for k, g in self._gradients([texts[j] for j in now], labels[now]).items():
                    mean[k] += 0.1 * (g - mean[k])
                    square[k] += 0.01 * (g * g - square[k])
                    move = mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-6)
                    self.weights[k] -= np.float32(rate * (1 - step / (steps + 1))) * move


def train(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    key: str = "doc_id",
    text: str = "text",
    sample_rows: int = SAMPLE_ROWS,
    sample_bytes: int = SAMPLE_BYTES,
) -> ByteNetwork:
    """A network fitted on at most ``sample_rows`` labelled documents, chosen by a hash of the key.

    Longer documents than ``sample_bytes``, and null labels or texts, are left out of
    the sample.  Without any labelled document, all scores are 0.5.
    """
    chosen = labels.select(key, F.col(label).cast("int").alias("label")).dropna()
    chosen = chosen.orderBy(F.xxhash64(F.col(key).cast("string")), key, "label").limit(sample_rows)
    rows = (
        docs.select(key, F.col(text).cast("binary").alias("text"))
        .where(F.octet_length("text") <= sample_bytes)
        .join(F.broadcast(chosen), key)
        .select(key, "text", "label")
    )
    # A key may repeat over many documents, so these are sampled in turn.  The sample is
    # written first, as a direct collect would merge the rows of all tasks on the driver.
    rows = rows.orderBy(F.xxhash64(F.col(key).cast("string"), "text"), key, "label").limit(sample_rows)
    rows = cut_lineage(rows).toPandas().sort_values([key, "label"])
    network = ByteNetwork()
    if len(rows):
        network.fit([bytes(x) for x in rows["text"]], rows["label"].to_numpy())
    else:
        network.weights["out"][:] = 0
    return network


def with_scores(docs: DataFrame, network: ByteNetwork, text: str = "text", into: str = "score") -> DataFrame:
    """``docs`` with the probability of label 1 in ``into``, which is replaced if it exists."""
    rows = docs.drop(into)
    at = [name.lower() for name in rows.columns].index(text.lower())

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, at)):
            texts = [x or b"" for x in batch.column(at).cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(network.score(texts), pa.float64())], names=[*batch.schema.names, into]
            )

    return map_batches(rows, scored, T.StructType([*rows.schema, T.StructField(into, T.DoubleType())]))


def in_part(key: Column, parts: int, part: int) -> Column:
    """Whether a checksum of ``key`` puts its row into one of ``parts`` parts."""
    return F.crc32(key.cast("string").cast("binary")) % parts == part
