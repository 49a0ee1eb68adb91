"""Document quality learned from preference pairs.

A Bradley-Terry model gives every document a worth: the chance that one
document is preferred to another is the logistic function of the difference of
their worths.  Worth is linear in features of the text's form (symbols, case,
repetition, word shape), so it carries over to unseen documents and languages.
Documents are then kept or rejected at a quantile of the worth.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentflow.llm import text_blocks as tb
from commentflow.llm.labelled import held_out, labelled_sample
from commentflow.session import read_table, ship_package

SAMPLE_ROWS = 20_000
PAIRS = 200_000
EDGES = 20

_SENTENCE = b".,;:'\"?()-"
_CLASSES = ("lower", "upper", "digit", "space", "line", "sentence", "!", "|", "symbol")


def _byte_classes() -> np.ndarray:
    kind = np.full(256, _CLASSES.index("symbol"))
    kind[tb.IS_LETTER] = _CLASSES.index("lower")
    kind[65:91] = _CLASSES.index("upper")
    kind[48:58] = _CLASSES.index("digit")
    kind[tb.IS_SPACE] = _CLASSES.index("space")
    kind[10] = _CLASSES.index("line")
    kind[list(_SENTENCE)] = _CLASSES.index("sentence")
    kind[ord("!")] = _CLASSES.index("!")
    kind[ord("|")] = _CLASSES.index("|")
    return kind


_KIND = _byte_classes()
_N_FEATURES = len(_CLASSES) + 6


def form_features(texts: pa.Array) -> np.ndarray:
    """One row of form features per text; shares lie in 0 to 1.

    Shares of each character class, then: log size, mean word length, words
    equal to the one before, distinct words, words per line, and words that
    mix letters with symbols.  An empty or null text has only zeros.
    """
    out = np.zeros((len(texts), _N_FEATURES))
    for block in tb.blocks(texts):
        n, k = len(block.starts), len(_CLASSES)
        doc = np.repeat(np.arange(n), block.sizes)
        kinds = _KIND[block.data]
        counts = np.bincount(doc * k + kinds, minlength=n * k).reshape(n, k)
        data = tb.lower(block.data)
        words = tb.words(block, data, ~tb.IS_SPACE)
        hashes = words.hashes()
        total = np.bincount(words.doc, minlength=n)
        same_doc = words.doc[1:] == words.doc[:-1]
        repeated = np.bincount(words.doc[1:][same_doc & (hashes[1:] == hashes[:-1])], minlength=n)
        tagged = np.sort(hashes >> np.uint64(11) | words.doc.astype(np.uint64) << np.uint64(53))
        new = np.ones(len(tagged), bool)
        new[1:] = tagged[1:] != tagged[:-1]
        distinct = np.bincount((tagged[new] >> np.uint64(53)).astype(np.int64), minlength=n)
        symbols = np.concatenate(([0], np.cumsum(kinds >= _CLASSES.index("!"))))
        letters = np.concatenate(([0], np.cumsum(kinds <= 1)))
        mixed = (symbols[words.end] > symbols[words.start]) & (letters[words.end] > letters[words.start])
        size, total1 = np.maximum(block.sizes, 1), np.maximum(total, 1)
        rows = slice(block.first, block.first + n)
        out[rows, :k] = counts / size[:, None]
        out[rows, k] = np.log1p(block.sizes)
        out[rows, k + 1] = np.bincount(words.doc, words.end - words.start, minlength=n) / total1
        out[rows, k + 2] = repeated / total1
        out[rows, k + 3] = distinct / total1
        out[rows, k + 4] = np.log1p(total / (counts[:, _CLASSES.index("line")] + 1))
        out[rows, k + 5] = np.bincount(words.doc[mixed], minlength=n) / total1
    return out


@dataclass
class QualityModel:
    """Worth per feature bin and the worth at which documents are kept."""

    edges: np.ndarray
    worth: np.ndarray
    cut: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """0 to 1 per text; 0.5 and more is kept."""
        margin = _binned(form_features(texts), self.edges) @ self.worth - self.cut
        return 1 / (1 + np.exp(-np.clip(margin, -500, 500)))


def _binned(features: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Indicator per feature and edge that the value exceeds the edge."""
    return (features[:, :, None] > edges[None]).reshape(len(features), -1).astype(np.float64)


def fit(features: np.ndarray, labels: np.ndarray, pairs: int = PAIRS, seed: int = 7) -> QualityModel:
    """Learn worths from pairs of one good (label 1) and one poor (0) text.

    The cut is the quantile of the worths that equals the share of poor texts.
    With labels of one kind only there are no pairs: all worths are then equal
    and every text gets that label; without any label every text is kept.
    """
    good, poor = np.flatnonzero(labels == 1), np.flatnonzero(labels == 0)
    if not len(good) or not len(poor):
        return QualityModel(np.zeros((_N_FEATURES, 1)), np.zeros(_N_FEATURES), 1.0 if len(poor) else -1.0)
    levels = np.linspace(0, 1, EDGES // 2 + 2)[1:-1]
    edges = np.sort(np.concatenate([np.quantile(features[rows], levels, axis=0) for rows in (good, poor)]), axis=0).T
    x = _binned(features, edges)
    rng = np.random.default_rng(seed)
    i, j = rng.choice(good, pairs), rng.choice(poor, pairs)
    worth, speed = np.zeros(x.shape[1]), np.zeros(x.shape[1])
    for _ in range(300):
        value = x @ worth
        surprise = 1 / (1 + np.exp(np.clip(value[i] - value[j], -500, 500)))
        pull = np.bincount(i, surprise, len(x)) - np.bincount(j, surprise, len(x))
        speed = 0.9 * speed + 0.2 * (x.T @ pull / pairs - 1e-4 * worth)
        worth += speed
    values = np.sort(x @ worth)
    return QualityModel(edges, worth, float(values[len(poor) - 1 : len(poor) + 1].mean()))


def learn(documents: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> QualityModel:
    """Learn from at most ``rows`` labelled documents; only their features
    reach the driver."""

    @F.arrow_udf("array<double>")
    def features(texts: pa.Array) -> pa.Array:
        return pa.FixedSizeListArray.from_arrays(form_features(texts).ravel(), _N_FEATURES).cast(pa.list_(pa.float64()))

    sample = labelled_sample(documents, labels, "quality", rows).select("label", features("text").alias("x")).toArrow()
    x = np.array(sample["x"].to_pylist(), float).reshape(-1, _N_FEATURES)
    return fit(x, sample["label"].to_numpy())


def score(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score`` (0 to 1, kept from 0.5) to every row, read from ``text``
    alone.  A null text counts as empty; an old ``score`` column is replaced."""

    @F.arrow_udf("double")
    def worth(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts))

    return documents.withColumn("score", worth.asNondeterministic()("text"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from two thirds of the labels.

    Columns: doc_id, held_out (not used for learning), score, predicted (1 from
    a score of 0.5, else 0).
    """
    ship_package(spark)
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels")
    model = learn(documents, labels.where(~held_out(F.col("doc_id"), 3, 1)))
    found = score(documents.withColumn("held_out", held_out(F.col("doc_id"), 3, 1)), model)
    return found.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
