"""Document quality from a conditional random field over lines.

Each line is good or bad.  The features of a line describe its characters
and words and those of the lines next to it; a linear-chain conditional
random field adds how labels follow one another.  It is trained on documents
whose lines all take the document's label.  The score of a document is the
mean probability of its lines being good, weighted by their length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.arrays import byte_codes, encoded, slices

#: At most this many labelled documents train the model, chosen by a hash of their id.
TRAINING_DOCS = 2000
THRESHOLD = 0.3
ROUNDS = 60

_UPPER, _LOWER, _DIGIT, _SPACE, _POINT, _OTHER, _LINE_END = range(7)


def _byte_kinds() -> np.ndarray:
    kinds = np.full(256, _OTHER, dtype=np.uint8)
    kinds[ord("A") : ord("Z") + 1] = _UPPER
    kinds[ord("a") : ord("z") + 1] = _LOWER
    kinds[128:] = _LOWER
    kinds[ord("0") : ord("9") + 1] = _DIGIT
    kinds[list(b" \t\r\v\f")] = _SPACE
    kinds[list(b".,;:'\"()?-")] = _POINT
    kinds[ord("\n")] = _LINE_END
    return kinds


def line_features(raw: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line, lengths of the lines in bytes, and lines per document."""
    n_lines = np.array([r.count(b"\n") + 1 for r in raw])
    data = np.frombuffer(b"\n".join(raw) + b"\n", dtype=np.uint8)
    kinds = _byte_kinds()[data]
    ends = np.flatnonzero(kinds == _LINE_END)
    starts = np.r_[0, ends[:-1] + 1]
    length = ends - starts
    count = lambda mask: np.add.reduceat(mask, starts, dtype=np.int64)
    by_kind = [count(kinds == k) for k in range(_LINE_END)]
    # capital Latin letters with accents are the byte C3 and one below 9F
    accented = np.zeros(len(data), dtype=bool)
    accented[1:] = (data[:-1] == 0xC3) & (data[1:] < 0x9F)
    upper = by_kind[_UPPER] + count(accented)

    blank = (kinds == _SPACE) | (kinds == _LINE_END)
    codes = np.where(blank, np.uint64(0), byte_codes()[data])
    first = ~blank
    first[1:] &= blank[:-1]
    words = np.flatnonzero(first)
    line_of = np.searchsorted(ends, words)
    n_words = np.bincount(line_of, minlength=len(ends))
    again = np.zeros(len(ends))
    if len(words):
        sums = np.add.reduceat(codes, words)
        same = (sums[1:] == sums[:-1]) & (line_of[1:] == line_of[:-1])
        again = np.bincount(line_of[1:][same], minlength=len(ends))
    doc = np.repeat(np.arange(len(raw)), n_lines)
    lines = pd.DataFrame({"doc": doc, "sum": np.add.reduceat(codes, starts)})
    repeated = lines.duplicated().to_numpy() & (n_words > 0)

    size, letters = np.maximum(length, 1), np.maximum(by_kind[_UPPER] + by_kind[_LOWER], 1)
    own = np.column_stack(
        [
            np.log1p(length),
            upper / letters,
            by_kind[_DIGIT] / size,
            by_kind[_OTHER] / size,
            by_kind[_POINT] / size,
            by_kind[_SPACE] / size,
            letters / np.maximum(n_words, 1),
            again / np.maximum(n_words, 1),
            repeated,
        ]
    ).astype(float)
    top, bottom = np.r_[True, doc[1:] != doc[:-1]], np.r_[doc[1:] != doc[:-1], True]
    before, after = np.roll(own, 1, axis=0), np.roll(own, -1, axis=0)
    before[top], after[bottom] = own[top], own[bottom]
    return np.column_stack([own, before, after, top, bottom]), length, n_lines


@dataclass
class LineModel:
    """Weights for lines being good, and scores for successive labels (bad first)."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    follow: np.ndarray

    def emissions(self, features: np.ndarray) -> np.ndarray:
        return ((features - self.centre) / self.scale) @ self.weights[1:] + self.weights[0]


def _forward_backward(good: np.ndarray, n_lines: np.ndarray, follow: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log sums over all labellings up to and after each line, for all documents side by side."""
    order = np.argsort(-n_lines, kind="stable")
    starts = (np.cumsum(n_lines) - n_lines)[order]
    lengths = n_lines[order]
    emit = np.column_stack([np.zeros(len(good)), good])
    ahead, behind = emit.copy(), np.zeros_like(emit)
    longest = int(lengths[0]) if len(lengths) else 0
    active = np.searchsorted(-lengths, -np.arange(longest), side="left")
    for t in range(1, longest):
        i = starts[: active[t]] + t
        into = ahead[i - 1][:, :, None] + follow
        ahead[i] += np.logaddexp(into[:, 0], into[:, 1])
    for t in range(longest - 1, 0, -1):
        i = starts[: active[t]] + t
        out = follow + (behind[i] + emit[i])[:, None, :]
        behind[i - 1] = np.logaddexp(out[:, :, 0], out[:, :, 1])
    return ahead, behind


def _good_share(ahead: np.ndarray, behind: np.ndarray) -> np.ndarray:
    total = ahead + behind
    return np.exp(total[:, 1] - np.logaddexp(total[:, 0], total[:, 1]))


def fit_lines(texts: pd.Series, labels: np.ndarray, rounds: int = ROUNDS, penalty: float = 1.0) -> LineModel:
    """Fit the field by gradient steps on the penalised likelihood of the line labels."""
    features, _, n_lines = line_features(encoded(texts)) if len(texts) else (np.zeros((0, 29)), None, np.zeros(0, int))
    if not len(features):
        return LineModel(np.zeros(29), np.ones(29), np.zeros(30), np.zeros((2, 2)))
    model = LineModel(features.mean(0), features.std(0) + 1e-6, np.zeros(features.shape[1] + 1), np.zeros((2, 2)))
    x = np.column_stack([np.ones(len(features)), (features - model.centre) / model.scale])
    y = np.repeat(np.asarray(labels, dtype=int), n_lines)
    inner = np.ones(len(y), dtype=bool)
    inner[np.cumsum(n_lines) - n_lines] = False
    i = np.flatnonzero(inner)
    seen = np.zeros((2, 2))
    np.add.at(seen, (y[i - 1], y[i]), 1)
    theta = np.zeros(x.shape[1] + 4)
    speed, energy = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, rounds + 1):
        weights, follow = theta[:-4], theta[-4:].reshape(2, 2)
        good = x @ weights
        ahead, behind = _forward_backward(good, n_lines, follow)
        p = _good_share(ahead, behind)
        emit = np.column_stack([np.zeros(len(good)), good])
        pair = ahead[i - 1][:, :, None] + follow + (emit[i] + behind[i])[:, None, :]
        pair = np.exp(pair - np.logaddexp.reduce(pair.reshape(-1, 4), axis=1)[:, None, None]) if len(i) else pair
        slope = np.r_[x.T @ (y - p), (seen - pair.sum(0)).ravel()] - penalty * theta
        slope /= len(y)
        speed = 0.9 * speed + 0.1 * slope
        energy = 0.99 * energy + 0.01 * slope**2
        theta = theta + 0.1 * (speed / (1 - 0.9**step)) / (np.sqrt(energy / (1 - 0.99**step)) + 1e-8)
    model.weights, model.follow = theta[:-4], theta[-4:].reshape(2, 2)
    return model


def score_texts(model: LineModel, texts: pd.Series) -> np.ndarray:
    """Length-weighted share of good lines per text, from 0 to 1."""
    raw = encoded(texts)
    out = np.zeros(len(raw))
    for a, b in slices(raw):
        features, length, n_lines = line_features(raw[a:b])
        good = _good_share(*_forward_backward(model.emissions(features), n_lines, model.follow))
        first = np.cumsum(n_lines) - n_lines
        out[a:b] = np.add.reduceat(good * (length + 1), first) / np.add.reduceat(length + 1, first)
    return np.clip(out, 0.0, 1.0)


def fit_quality_model(docs: DataFrame, labels: DataFrame, max_docs: int = TRAINING_DOCS) -> LineModel:
    """Fit on at most ``max_docs`` labelled documents (``doc_id``, ``quality`` 0 or 1).

    The sample is the only data that reaches the driver.  Without labelled
    documents every text scores 0.5.
    """
    sample = (
        labels.filter(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
        .select("doc_id", "quality")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality")
        .limit(max_docs)
    )
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").toPandas().sort_values(["doc_id", "quality"])
    return fit_lines(rows["text"], rows["quality"].to_numpy())


def quality_score(model: LineModel, text: Column) -> Column:
    """Quality of a text from 0 to 1; null and empty texts are scored as one empty line."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(score_texts(model, texts))

    return score(text)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training: a fifth of all ids, by checksum."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def _model(spark: SparkSession, docs: DataFrame, tables_dir: str) -> LineModel:
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").filter(~held_out(F.col("doc_id")))
    return fit_quality_model(docs, labels)


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score and decision for every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    score = quality_score(_model(spark, docs, tables_dir), F.col("text"))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score")).withColumn(
        "predicted", F.when(F.col("score") >= THRESHOLD, 1).otherwise(0)
    )


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that the quality model doesn't reject."""
    return docs.filter(quality_score(_model(spark, docs, tables_dir), F.col("text")) >= THRESHOLD)
