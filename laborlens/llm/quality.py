"""Text quality from compression.

One zstandard dictionary is built from good and one from bad labelled text.  A text that compresses
better with the good one resembles good text: the difference in compressed size per byte, turned into
a probability by a logistic curve fitted to labelled rows, is its score.  The curve also knows the
text's length, since a short text gives little evidence.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from laborlens.llm.texts import utf8

PIECE = 1024  # texts are compressed in pieces of so many bytes, so that the dictionaries matter throughout
LEVEL = 3
DICTIONARY = 112_640
SAMPLE_ROWS = 4000  # labelled rows per class for the dictionaries, and in all for the curve, at most
SMOOTHING = 64  # bytes added to each text's size, against chance in very short texts


@dataclass(frozen=True)
class QualityModel:
    good: bytes
    bad: bytes
    weights: tuple[float, ...]  # of the difference, of the length, and the constant


def size_difference(good: bytes, bad: bytes):
    """A function on text columns: how much smaller, per byte, the good dictionary makes a text."""

    @F.arrow_udf("double")
    def difference(texts: pa.Array) -> pa.Array:
        settings = zstandard.ZstdCompressionParameters.from_level(
            LEVEL, write_content_size=False, write_checksum=False, write_dict_id=False)
        with_good, with_bad = (
            zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(d), compression_params=settings).compress
            for d in (good, bad))
        data, starts = utf8(texts)
        gained = np.zeros(len(texts))
        for row in range(len(texts)):
            for at in range(starts[row], starts[row + 1], PIECE):
                piece = data[at : min(at + PIECE, starts[row + 1])]
                gained[row] += len(with_bad(piece)) - len(with_good(piece))
        return pa.array(gained / (np.diff(starts) + SMOOTHING))

    return difference


def length_share(text: Column) -> Column:
    """Rises from 0 for an empty text towards 1."""
    size = F.octet_length(F.coalesce(text, F.lit("")))
    return size / (size + SMOOTHING)


def fit_curve(features: np.ndarray, y: np.ndarray) -> tuple[float, ...]:
    """Weights of a logistic regression with a constant, lightly regularized so that separable rows have an answer."""
    scale = np.append(features.std(axis=0), 1.0)
    scale[scale == 0] = 1.0
    features = np.column_stack([features, np.ones(len(features))]) / scale
    penalty = np.array([0.1] * (len(scale) - 1) + [1e-3])
    weights = np.zeros(len(scale))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        hessian = (features * (p * (1 - p))[:, None]).T @ features + np.diag(penalty)
        step = np.linalg.solve(hessian, features.T @ (y - p) - penalty * weights)
        weights += step
        if np.abs(step).max() < 1e-8:
            break
    return tuple((weights / scale).tolist())


def fit_quality(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn from ``labels`` (doc_id, quality 0 or 1) of ``documents`` (doc_id, text).

    At most SAMPLE_ROWS rows of each class build the dictionaries, from one piece each, and as many other
    rows fit the curve; rows are taken by the hash of their doc_id.  Without rows of both classes there is
    nothing to tell apart and every text scores 1.
    """
    texts = documents.select("doc_id", "text")
    known = labels.filter(F.col("quality").isin(0, 1)).select("doc_id", "quality").join(
        documents.select("doc_id").distinct(), "doc_id", "left_semi")
    order = F.xxhash64("doc_id")
    takes_part = F.pmod(order, F.lit(2)) == 0  # the other half fits the curve

    def with_text(rows: DataFrame) -> DataFrame:
        return texts.join(F.broadcast(rows.limit(SAMPLE_ROWS)), "doc_id")  # bounded by the limit

    pieces = F.greatest(F.lit(1), F.ceil(F.char_length("text") / PIECE))
    piece = F.substring(F.col("text"), (F.pmod(F.xxhash64("text"), pieces) * PIECE + 1).cast("int"), F.lit(PIECE))
    samples = [
        [r.piece.encode() for r in with_text(known.filter(takes_part & (F.col("quality") == k)).orderBy(order))
         .select(F.coalesce(piece, F.lit("")).alias("piece")).collect()]
        for k in (1, 0)
    ]
    if not all(any(s) for s in samples):
        return QualityModel(b"", b"", ())
    good, bad = (dictionary(s) for s in samples)
    rest = with_text(known.filter(~takes_part).orderBy(order))
    curve = rest.select(
        size_difference(good, bad)("text").alias("gained"), length_share(F.col("text")).alias("length"),
        F.col("quality").cast("double").alias("y")).toPandas()
    if curve["y"].nunique() < 2:
        return QualityModel(b"", b"", ())
    return QualityModel(good, bad, fit_curve(curve[["gained", "length"]].to_numpy(), curve["y"].to_numpy()))


def dictionary(samples: list[bytes]) -> bytes:
    """A trained dictionary, or the samples themselves where there are too few to train one."""
    try:
        return zstandard.train_dictionary(DICTIONARY, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY:]


def quality_score(model: QualityModel, text: Column) -> Column:
    """Probability that a text is good; null counts as empty."""
    if not model.good:
        return F.lit(1.0)
    gained, length, constant = model.weights
    return 1 / (1 + F.exp(-(size_difference(model.good, model.bad)(text) * gained + length_share(text) * length + constant)))


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with a model that never saw a third of the labels.

    Rows whose crc32 of doc_id (as text) leaves 1 when divided by 3 are held out.
    Returns doc_id, held_out, score and predicted.
    """
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = fit_quality(documents, labels.filter(~held_out))
    return documents.select("doc_id", held_out.alias("held_out"), quality_score(model, F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))
