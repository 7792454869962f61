"""Quality scores from how well good and bad text compress a document.

One zstandard dictionary is built from text labelled good, one from text
labelled bad. A document is cut into short pieces that are compressed with
either; the difference of the two sizes over their sum, and the size over
the text's length, go into a logistic curve fitted on further labelled rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PIECE = 500  # bytes compressed at once: short, so that the dictionary matters
DICTIONARY = 32_768
LEVEL = 1
SAMPLE_ROWS = 6000  # labelled documents taken for the fit, at most
SAMPLE_PARTS = 32  # parts of each, at most, drawn from all over the text
PART_CHARS = 512
SAMPLE_PIECES = 6000  # pieces given to the dictionary builder, at most


def _pieces(data: bytes) -> list[bytes]:
    return [data[i:i + PIECE] for i in range(0, len(data), PIECE)] or [b""]


@dataclass
class CompressionModel:
    """Two dictionaries and the weights of the calibrating curve.

    Without dictionaries (labels of one kind only, or none) every text gets
    ``prior``.
    """

    bad: bytes | None
    good: bytes | None
    weights: tuple[float, float, float]
    prior: float

    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        found = []
        for data in (self.bad, self.good):
            dictionary = zstandard.ZstdCompressionDict(data)
            dictionary.precompute_compress(level=LEVEL)
            found.append(zstandard.ZstdCompressor(dict_data=dictionary, write_content_size=False, write_dict_id=False))
        return found

    def features(self, texts: list[str | None]) -> np.ndarray:
        bad, good = self._compressors()
        rows = []
        for text in texts:
            data = (text or "").encode()
            pieces = _pieces(data)
            a, b = (sum([len(c.compress(p)) for p in pieces]) for c in (bad, good))
            rows.append(((a - b) / (a + b), (a + b) / (len(data) + 20)))
        return np.array(rows).reshape(-1, 2)

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Between 0 and 1 for each text; higher is better."""
        if self.bad is None:
            return np.full(len(texts), self.prior)
        z = self.weights[0] + self.features(texts) @ np.array(self.weights[1:])
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _dictionary(texts: list[str]) -> bytes | None:
    pieces = [p for t in texts for p in _pieces(t.encode())]
    pieces = [pieces[i] for i in np.random.default_rng(7).permutation(len(pieces))[:SAMPLE_PIECES]]
    try:
        return zstandard.train_dictionary(DICTIONARY, pieces).as_bytes()
    except zstandard.ZstdError:  # too little text to choose from: take it as it is
        return b"".join(pieces)[:DICTIONARY] or None


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float, float]:
    """Weights by Newton steps with a light ridge."""
    mean, spread = x.mean(0), x.std(0) + 1e-9
    rows = np.column_stack([np.ones(len(x)), (x - mean) / spread])
    w = np.zeros(3)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(rows @ w, -30, 30)))
        slope = rows.T @ (p - y) + 0.01 * w
        w -= np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + 0.01 * np.eye(3), slope)
    scaled = w[1:] / spread
    return float(w[0] - scaled @ mean), float(scaled[0]), float(scaled[1])


def _drawn_parts(text: Column, seed: Column) -> Column:
    """A text, or where it is long some of its parts in their order, chosen by a hash."""
    parts = F.sequence(F.lit(0), F.floor(F.length(text) / PART_CHARS))
    drawn = F.slice(F.array_sort(F.transform(parts, lambda i: F.struct(F.xxhash64(seed, i).alias("draw"), i.alias("i")))), 1, SAMPLE_PARTS)
    chosen = F.array_sort(F.transform(drawn, lambda d: d["i"]))
    return F.array_join(F.transform(chosen, lambda i: F.substring(text, (i * PART_CHARS + 1).cast("int"), F.lit(PART_CHARS))), "")


def fit(docs: DataFrame, labels: DataFrame) -> CompressionModel:
    """Fit on ``docs`` (``doc_id, text``) labelled by ``labels`` (``doc_id, quality``).

    At most ``SAMPLE_ROWS`` labelled documents are taken, in an order given
    by a hash of their id, and at most ``SAMPLE_PARTS`` parts of each.
    Rows without a label of 0 or 1 are left out.
    """
    chosen = (labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
              .select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_ROWS))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        "doc_id", "quality", _drawn_parts(F.col("text"), F.col("doc_id")).alias("text")).collect()
    # by a checksum, for labels may follow the order of the ids
    rows.sort(key=lambda r: (crc32(str(r["doc_id"]).encode()), r["doc_id"], r["text"] or ""))
    y = np.array([r["quality"] for r in rows], float)
    prior = float(y.mean()) if len(y) else 0.5
    building, checking = rows[::2], rows[1::2]
    bad, good = (_dictionary([r["text"] or "" for r in building if r["quality"] == q]) for q in (0, 1))
    if bad is None or good is None or len({r["quality"] for r in checking}) < 2:
        return CompressionModel(None, None, (0.0, 0.0, 0.0), prior)
    model = CompressionModel(bad, good, (0.0, 0.0, 0.0), prior)
    x = model.features([r["text"] for r in checking])
    model.weights = _logistic(x, np.array([r["quality"] for r in checking], float))
    return model


def quality_score(model: CompressionModel, text: str | Column) -> Column:
    """The score of a text column, whole texts, a null counting as empty."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(model.score(batch.tolist()))

    return score(text)


def is_held_out(doc_id: Column) -> Column:
    """True for the third of the documents whose labels no model may see."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1
