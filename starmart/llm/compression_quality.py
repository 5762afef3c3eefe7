"""Text quality from compression: how much better does good text help to compress a document than bad text?

Two zstandard dictionaries are built from labelled good and bad documents. A document is
compressed in chunks with each, and the difference of the sizes, over their sum, says which it
resembles. A logistic curve fitted on other labelled documents turns that, together with the
compression ratio (text that repeats itself shrinks to nothing with either dictionary), into a
probability.
"""

from __future__ import annotations

import random
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrow import text_runs
from starmart.llm.labelled import labelled_sample
from starmart.llm.storage import stored

#: Labelled documents that are fetched to fit the model, at most so many of each label.
SAMPLE_PER_LABEL = 3000
#: Chunks that a labelled text adds to a dictionary's training set at most, drawn from all over the text.
CHUNKS_PER_TEXT = 8
CHUNK_BYTES = 1000
DICTIONARY_BYTES = 32_768


def _chunks(text: str | None) -> list[bytes]:
    data = (text or "").encode()
    return [data[at:at + CHUNK_BYTES] for at in range(0, len(data), CHUNK_BYTES)]


@dataclass
class CompressionModel:
    """Dictionaries (bad, good) and the weights of the logistic curve; small enough to broadcast."""

    dictionaries: tuple[bytes, bytes]
    weights: np.ndarray

    def __post_init__(self):
        self._compressors = None

    def __getstate__(self):
        return {"dictionaries": self.dictionaries, "weights": self.weights, "_compressors": None}

    def features(self, text: str | None) -> np.ndarray:
        import zstandard

        if self._compressors is None:
            made = [zstandard.ZstdCompressionDict(d) for d in self.dictionaries]
            for d in made:
                d.precompute_compress(level=1)
            self._compressors = [zstandard.ZstdCompressor(dict_data=d, write_content_size=False, write_checksum=False,
                                                          write_dict_id=False).compress for d in made]
        chunks = _chunks(text)
        size = sum(map(len, chunks))
        if not size:
            return np.array([1.0, 0, 0, 0, 0, 0])
        bad, good = (sum(len(compress(c)) for c in chunks) for compress in self._compressors)
        difference, ratio = 10 * (bad - good) / (bad + good), np.log(good / size)
        # A short text's sizes say little, and its ratio is another than a long text's.
        return np.array([1.0, difference, ratio, ratio * ratio, difference * ratio, 10 / np.sqrt(size)])

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.features(text) @ self.weights, -30, 30))))


def _fit_curve(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Weighted logistic regression by Newton's method, with a light pull to zero."""
    w, pull = np.zeros(x.shape[1]), np.diag([1e-6] + [1e-2] * (x.shape[1] - 1))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x.T * (weight * p * (1 - p) + 1e-9)) @ x + pull, x.T @ (weight * (y - p)) - pull @ w)
        w = w + np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return w


def _over_texts(rows: DataFrame, text_col: str, kind: str, work: Callable[[str | None], list]) -> list:
    """``(_label, work(text))`` of every row, computed where the texts are."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in text_runs(batch.column(1)):
                yield pa.RecordBatch.from_pydict({"label": batch.column(0).slice(at, len(texts)), "found": [work(t) for t in texts.to_pylist()]})
    return [tuple(r) for r in rows.select("_label", text_col).mapInArrow(run, f"label int, found array<{kind}>").collect()]


def fit_compression_model(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
                          sample_per_label: int = SAMPLE_PER_LABEL, chunks_per_text: int = CHUNKS_PER_TEXT) -> CompressionModel:
    """Fit on at most ``sample_per_label`` documents of each label: half make the dictionaries, half the curve.

    The Spark driver gets ``chunks_per_text`` chunks of a document for the dictionaries, and six
    numbers from a whole document for the curve. Empty texts are left out.
    """
    import zstandard

    sample, counts = labelled_sample(documents.select(id_col, text_col).where(F.octet_length(text_col) > 0), labels, sample_per_label, label_col, id_col)
    sample = stored(sample, "labelled-texts")
    half = F.pmod(F.xxhash64(id_col, F.lit("half")), F.lit(2))

    def drawn(text: str) -> list[bytes]:
        chunks = _chunks(text)
        return random.Random(len(text)).sample(chunks, min(chunks_per_text, len(chunks)))

    pieces = sorted(_over_texts(sample.where(half == 0), text_col, "binary", drawn))
    dictionaries = []
    for value in (0, 1):
        chunks = [bytes(c) for label, own in pieces if label == value for c in own]
        random.Random(0).shuffle(chunks)
        try:
            dictionaries.append(zstandard.train_dictionary(DICTIONARY_BYTES, chunks).as_bytes())
        except zstandard.ZstdError:  # too little text to choose from: take all of it
            dictionaries.append((b"".join(chunks)[-DICTIONARY_BYTES:] or b"\n").rjust(8, b"\n"))
    model = CompressionModel(tuple(dictionaries), np.zeros(6))
    known = sorted(_over_texts(sample.where(half == 1), text_col, "double", lambda text: model.features(text).tolist()))
    if {label for label, _ in known} == {0, 1}:
        y = np.array([label for label, _ in known], float)
        share = np.where(y == 1, counts[1] / y.sum(), counts[0] / (1 - y).sum())
        model.weights = _fit_curve(np.array([features for _, features in known]), y, share * len(y) / sum(counts.values()))
    else:  # one label, or none: nothing tells texts apart
        model.weights[0] = {(): 0.0, (0,): -5.0, (1,): 5.0}[tuple(sorted(counts))[:1] if len(counts) == 1 else ()]
    return model


def score_quality(documents: DataFrame, model: CompressionModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score) of every row: the probability that its whole text is good.

    A null or empty text gets the score of an unknown text. Repeated rows stay; other columns
    are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = shared.value.score
        for batch in batches:
            scores = [score(t) for _, texts in text_runs(batch.column(1)) for t in texts.to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["id", "score"])

    kind = documents.schema[id_col].dataType.simpleString()
    scored = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(run, f"id {kind}, score double")
    return scored.withColumnRenamed("id", id_col)
