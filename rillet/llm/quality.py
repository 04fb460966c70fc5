"""Text quality by co-training: a classifier of contents and one of metadata teach each other.

Both are logistic regressions over hashed binary features.  They start from the labelled documents;
in each round either one labels the unlabelled documents of which it is surest, and the other learns
from them.  Labelled documents kept aside then weigh the two scores into one probability and give the
threshold.  Models are small and are shared with the tasks that score every whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from rillet.llm.wordcodes import WHITE_SPACE, mix, slices, split_words

FEATURE_BITS = 18
FEATURES = 1 << FEATURE_BITS
ROUNDS, STEPS = 2, 150
#: Features in fewer documents are not used, and weights are drawn to zero by this much.
LEAST_DOCUMENTS, SPARSITY = 4, 5e-4
#: How sure a classifier must be to teach, and how many documents of each label it adds a round.
SURE, TAUGHT = 0.97, 500
#: Documents kept aside for calibration: one in this many.
ASIDE = 4

#: Words of contents are divided by punctuation too.
BREAKS = WHITE_SPACE + b".,;:!?\"'()[]{}*#$%&|<>/\\"

#: Features for shares of repeated and of capitalised words, in tenths.
_SHARES = (mix(np.arange(22, dtype=np.uint64) + np.uint64(1 << 32)) >> np.uint64(64 - FEATURE_BITS)).astype(
    np.int64).reshape(2, 11)
_SAMPLE = "label double, aside boolean, contents binary, metadata binary"


class QualityModel(NamedTuple):
    """Weights of both views (the last one is the intercept), and how their scores are combined."""

    contents: np.ndarray
    metadata: np.ndarray
    blend: np.ndarray
    threshold: float


def content_features(column: pa.Array) -> list[np.ndarray]:
    """Features of each text: its words, their last characters, and how much it repeats itself."""
    plain = split_words(column, lower=True, breaks=BREAKS)
    code = (plain.code >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
    words = split_words(column)
    last = words.data[words.end - 1].astype(np.uint64)
    before = np.where(words.end - words.start > 1, words.data[words.end - 2], 0).astype(np.uint64)
    ending = (mix(last * np.uint64(256) + before + np.uint64(7)) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
    capital = (words.data[words.start] >= 65) & (words.data[words.start] <= 90)
    again = np.append(words.code[1:] == words.code[:-1], False)
    out = []
    for a, b, c, d in zip(words.first[:-1].tolist(), words.first[1:].tolist(),
                          plain.first[:-1].tolist(), plain.first[1:].tolist()):
        shares = [0.0, 0.0] if a == b else [again[a:b - 1].sum() / (b - a), capital[a:b].mean()]
        out.append(np.unique(np.concatenate([code[c:d], ending[a:b], [
            _SHARES[k][int(10 * share)] for k, share in enumerate(shares)]])))
    return out


def metadata_features(*columns: list) -> list[np.ndarray]:
    """A feature for each metadata value; a null is a value of its own."""
    texts = pa.array([f"{k}\x1f{'' if v is None else v!s}".replace(" ", "\x1f") for row in zip(*columns)
                      for k, v in enumerate(row)], pa.string())
    codes = split_words(texts).code >> np.uint64(64 - FEATURE_BITS)
    return list(codes.astype(np.int64).reshape(-1, len(columns)))


def _metadata(documents: DataFrame) -> list[Column]:
    """Source, language and length class, where the table has them."""
    names = [c for c in ("source", "lang") if c in documents.columns]
    return [*(F.col(c).cast("string") for c in names),
            F.floor(F.log2(F.greatest(F.length(F.col("text").cast("string")), F.lit(1)))).cast("string").alias("size")]


def train_quality_model(documents: DataFrame, labels: DataFrame, most_rows: int = 8_000) -> QualityModel | None:
    """Learn which documents are good: labelled with ``quality`` 1 and not with ``toxic`` 1.

    ``labels`` has ``doc_id``, ``quality`` and ``toxic``; rows without a quality are left out.  At most
    about ``most_rows`` labelled and as many unlabelled documents are used, drawn by a hash of their
    doc_id, so training costs the same for a corpus of any size.  Returns None where the labels don't
    hold both good and bad documents."""
    good = (F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) != 1)
    known = (labels.where("doc_id is not null and quality is not null").groupBy("doc_id")
             .agg(F.min(good.cast("double")).alias("label")))
    share = F.pmod(F.xxhash64("doc_id", F.lit("quality")), F.lit(1_000_003)) / 1_000_003
    # About most_rows short rows: small enough to send to every task, so no text is shuffled.
    drawn = F.broadcast(known.where(share < most_rows / max(1, known.count())))
    more = share < most_rows / max(1, documents.count())
    part = (documents.where("text is not null and doc_id is not null")
            .select("doc_id", F.col("text").cast("string"), *_metadata(documents))
            .join(drawn, "doc_id", "left").where(F.col("label").isNotNull() | more))
    rows = part.select("text", "label", (F.pmod(F.xxhash64("doc_id"), F.lit(ASIDE)) == 0).alias("aside"),
                       *part.columns[2:-1]).mapInArrow(_sample, _SAMPLE).toArrow()
    label = rows["label"].to_numpy()
    aside = rows["aside"].to_numpy() & ~np.isnan(label)
    views = [_Rows([np.frombuffer(b, np.int32) for b in rows[c].to_pylist()]) for c in ("contents", "metadata")]
    if any(len(set(label[part & ~np.isnan(label)])) < 2 for part in (aside, ~aside)):
        return None
    return co_train(views, label, aside)


def _sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in slices(whole, 0)):
        meta = metadata_features(*(c.to_pylist() for c in batch.columns[3:]))
        yield pa.record_batch([batch.column(1), batch.column(2), *(
            pa.array([f.astype(np.int32).tobytes() for f in view], pa.binary())
            for view in (content_features(batch.column(0)), meta))], ["label", "aside", "contents", "metadata"])


class _Rows:
    """Sparse binary rows."""

    def __init__(self, features: list[np.ndarray]) -> None:
        self.size = np.array([len(f) for f in features])
        self.flat = np.concatenate([*features, np.zeros(0, np.int32)]).astype(np.int64)
        self.row = np.repeat(np.arange(len(features)), self.size)

    def score(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, weights[self.flat], len(self.size)) + weights[-1]

    def take(self, chosen: np.ndarray) -> _Rows:
        out = _Rows.__new__(_Rows)
        keep = chosen[self.row]
        out.size, out.flat = self.size[chosen], self.flat[keep]
        out.row = (np.cumsum(chosen) - 1)[self.row[keep]]
        return out


def _chance(score: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


def fit(rows: _Rows, label: np.ndarray) -> np.ndarray:
    """Logistic regression with sparse weights, by AdaGrad: rare telling words gain weight fast, and
    words that tell nothing keep none."""
    weights, seen = np.zeros(FEATURES + 1), np.full(FEATURES + 1, 1e-6)
    rare = np.bincount(rows.flat, minlength=FEATURES) < LEAST_DOCUMENTS
    for _ in range(STEPS):
        error = (_chance(rows.score(weights)) - label) / len(label)
        slope = np.append(np.where(rare, 0, np.bincount(rows.flat, error[rows.row], FEATURES)), error.sum())
        seen += slope ** 2
        rate = 0.1 / np.sqrt(seen)
        weights -= rate * slope
        weights[:-1] = np.sign(weights[:-1]) * np.maximum(0, np.abs(weights[:-1]) - SPARSITY * rate[:-1])
    return weights


def co_train(views: list[_Rows], label: np.ndarray, aside: np.ndarray) -> QualityModel:
    """Train both views; ``label`` is NaN for unlabelled rows, ``aside`` marks those for calibration."""
    taught = [np.where(aside, np.nan, label) for _ in views]
    for turn in range(ROUNDS + 1):
        weights = [fit(view.take(~np.isnan(t)), t[~np.isnan(t)]) for view, t in zip(views, taught)]
        if turn == ROUNDS:
            break
        for mine, other in ((0, 1), (1, 0)):
            chance = _chance(views[mine].score(weights[mine]))
            free = np.isnan(taught[other]) & ~aside
            for value, sure in ((1.0, chance), (0.0, 1 - chance)):
                best = np.flatnonzero(free & (sure >= SURE))
                best = best[np.argsort(-sure[best], kind="stable")[:TAUGHT]]
                taught[other][best] = value
    scores = np.stack([v.score(w)[aside] for v, w in zip(views, weights)] + [np.ones(aside.sum())])
    blend, truth = np.array([1.0, 0.0, 0.0]), label[aside]
    for _ in range(500):
        chance = _chance(blend @ scores)
        curve = (scores * (chance * (1 - chance) + 1e-6)) @ scores.T + 1e-3 * np.eye(3)
        step = np.linalg.solve(curve, scores @ (truth - chance) - 1e-3 * blend)
        blend = blend + np.clip(step, -0.5, 0.5)
        if np.abs(step).max() < 1e-8:
            break
    chance = _chance(blend @ scores)
    cuts = np.unique(np.append(chance, 0.5))
    # Keep good documents first: a good one lost counts twice as much as a bad one kept.
    loss = [2 * np.sum((chance < c) & (truth == 1)) + np.sum((chance >= c) & (truth == 0)) for c in cuts]
    best = cuts[np.flatnonzero(loss == np.min(loss))]
    return QualityModel(*(w.astype(np.float32) for w in weights), blend, float(best.mean()))


def chance_good(texts: pa.Array, metadata: list[pa.Array], model: QualityModel | None) -> np.ndarray:
    """The probability that each text is good; 0 for a null, and 1 for all others without a model."""
    chance = np.ones(len(texts))
    if model:
        views = (_Rows(content_features(texts)), _Rows(metadata_features(*(c.to_pylist() for c in metadata))))
        chance = _chance(model.blend @ np.stack([*(v.score(w) for v, w in zip(views, model[:2])), chance]))
    return np.where(np.asarray(texts.is_valid()), chance, 0.0)


def keep_good(documents: DataFrame, model: QualityModel | None) -> DataFrame:
    """The rows of good documents, with all their columns."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    names, width = documents.columns, len(documents.columns)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, width)):
            chance = chance_good(batch.column(width), batch.columns[width + 1:], shared.value)
            good = pa.array(chance >= (shared.value.threshold if shared.value else 0.5))
            yield pa.record_batch(batch.columns[:width], names).filter(good)

    longest = max(names, key=len)  # names made longer than it are new
    read = [F.col("text").cast("string"), *_metadata(documents)]
    return (documents.select("*", *(c.alias(f"{longest}_{k}") for k, c in enumerate(read)))
            .mapInArrow(keep, documents.schema))


def score_quality(documents: DataFrame, model: QualityModel | None) -> DataFrame:
    """Score every whole text: ``doc_id``, ``quality_score`` (the probability that it is good) and
    ``accepted``, one row per input row.

    Reads ``doc_id``, ``text`` and, where there, ``source`` and ``lang``.  A null text scores 0 and is
    not accepted; without a model, all other texts are accepted with score 1."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, 1)):
            chance = chance_good(batch.column(1), batch.columns[2:], shared.value)
            least = shared.value.threshold if shared.value else 0.5
            yield pa.record_batch([batch.column(0), pa.array(chance), pa.array(chance >= least)],
                                  ["doc_id", "quality_score", "accepted"])

    return (documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), *_metadata(documents))
            .mapInArrow(score, "doc_id long, quality_score double, accepted boolean"))
