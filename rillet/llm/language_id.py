"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from rillet.llm.wordcodes import slices

#: N-grams of one to three characters fall into this many buckets (a power of two).
BUCKETS = 1 << 16
LONGEST = 3
SMOOTHING = 0.5
UNKNOWN = "und"


class LanguageModel(NamedTuple):
    """``weights[l, b]`` is the log-probability of bucket ``b`` in ``languages[l]``."""

    languages: list[str]
    prior: np.ndarray
    weights: np.ndarray


@cache
def _alphabet() -> np.ndarray:
    """Every code point's lower-case letter; 32 for whatever is not a letter."""
    points = np.full(0x110000, 32, np.uint32)
    for k in range(0x110000):
        if (c := chr(k)).isalpha():
            points[k] = ord(c.lower()[0])
    return points


def _buckets(column: pa.Array) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """For each n the bucket of the n-gram at every character; where texts begin in that run of
    characters; how many letters each text has.  Texts are divided by one space."""
    texts = [t or "" for t in column.to_pylist()]
    points = np.frombuffer((" ".join(texts) + " ").encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = _alphabet()[points]
    begins = np.cumsum([0] + [len(t) + 1 for t in texts[:-1]])
    counts = np.add.reduceat((letters != 32).astype(np.int64), begins)
    code, grams = np.zeros(len(letters), np.uint64), []
    for n in range(LONGEST):
        code[:len(code) - n] = code[:len(code) - n] * np.uint64(0x9E3779B97F4A7C15) + letters[n:]
        # A gram that reaches over the end of its text would depend on its neighbour: the dividing
        # space and what follows it are the same for all, so those few grams are read as spaces.
        grams.append(((code * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(48)).astype(np.int64) % BUCKETS)
    for n in range(1, LONGEST):
        for back in range(n):
            at = np.append(begins[1:], len(letters)) - 1 - back
            grams[n][at[at >= 0]] = 0
    return grams, begins, counts


def train_language_model(labelled: DataFrame, most_rows: int = 20_000) -> LanguageModel:
    """Learn from the ``text`` and ``lang`` columns of labelled rows (nulls are left out).

    About ``most_rows`` rows are used, drawn by a hash of the text with an equal share for each
    language, so training costs the same for a corpus of any size.  Languages are the distinct
    values of ``lang``; with no labelled row the model knows none and answers ``und``."""
    rows = labelled.select("text", F.col("lang").cast("string")).where("text is not null and lang is not null")
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(counts)
    if not languages:
        return LanguageModel([], np.zeros(0), np.zeros((0, BUCKETS)))
    share = most_rows / len(languages)
    fraction = F.create_map(*(F.lit(x) for k, n in counts.items() for x in (k, min(1.0, share / n))))
    drawn = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < fraction[F.col("lang")] * 1_000_003)
    sums = (drawn.mapInArrow(_count, "lang string, bucket int, n long")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    weights = np.full((len(languages), BUCKETS), SMOOTHING)
    np.add.at(weights, (np.searchsorted(languages, sums["lang"].to_numpy(str)), sums["bucket"].to_numpy()),
              sums["n"].to_numpy())
    weights = np.log(weights / weights.sum(axis=1, keepdims=True))
    weights[:, 0] = 0.0
    return LanguageModel(languages, np.full(len(languages), -np.log(len(languages))), weights)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[str, np.ndarray] = {}
    for batch in (part for whole in batches for part in slices(whole, 0)):
        grams, begins, _ = _buckets(batch.column(0))
        lengths = np.diff(np.append(begins, len(grams[0])))
        langs = np.array(batch.column(1).to_pylist())
        for lang in set(langs.tolist()):
            mine = np.repeat(langs == lang, lengths)
            for gram in grams:
                sums[lang] = sums.get(lang, 0) + np.bincount(gram[mine], minlength=BUCKETS)
    for lang, total in sums.items():
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array([lang] * len(used)), pa.array(used.astype(np.int32)),
                               pa.array(total[used])], ["lang", "bucket", "n"])


def predict_language(documents: DataFrame, model: LanguageModel, *keep: Column) -> DataFrame:
    """Label every whole text: the columns ``keep``, then ``lang_pred`` and ``score``.

    Only ``text`` is read for the prediction.  The score is the language's posterior probability;
    a null text or one without any letter gets ``und`` with score 0."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    table = documents.select(F.col("text").cast("string").alias("text"), *keep)
    schema = StructType([*table.schema.fields[1:], StructField("lang_pred", StringType()),
                         StructField("score", DoubleType())])

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, 0)):
            names, scores = classify(batch.column(0), shared.value)
            yield pa.record_batch([*batch.columns[1:], pa.array(names, pa.string()), pa.array(scores)],
                                  schema.names)

    return table.mapInArrow(label, schema)


def classify(column: pa.Array, model: LanguageModel) -> tuple[list[str], np.ndarray]:
    """The language and its probability for each text of an Arrow column."""
    if not len(column) or not model.languages:
        return [UNKNOWN] * len(column), np.zeros(len(column))
    grams, begins, letters = _buckets(column)
    total = np.stack([p + sum(np.add.reduceat(w[g], begins) for g in grams)
                      for p, w in zip(model.prior, model.weights)], axis=1)
    odds = np.exp(total - total.max(axis=1, keepdims=True))
    best = total.argmax(axis=1)
    score = odds.max(axis=1) / odds.sum(axis=1)
    return ([model.languages[b] if n else UNKNOWN for b, n in zip(best.tolist(), letters.tolist())],
            np.where(letters > 0, score, 0.0))
