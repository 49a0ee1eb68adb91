"""Toxicity classifier that does not react to which group a text mentions.

Labelled texts that name a group are copied with the name of another group of
the same kind.  Training is penalised when the two copies score differently,
so words for people carry no weight of their own, and neutral mentions of a
group often seen in abuse are not taken for abuse.

Features are whole words and their first four to nine letters, which catches
inflected and coined forms.  Every feature of the learning rows counts; the
less its presence says about their labels, the more its weight is penalised.
Scores are calibrated on learning rows that the scoring weights have not seen.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentflow.llm import text_blocks as tb
from commentflow.llm.labelled import held_out, labelled_sample
from commentflow.session import read_table, ship_package, workspace

SAMPLE_ROWS = 20_000
PENALTY = 1e-4
# A feature with this much evidence (a likelihood ratio statistic) is scaled by a half.
HALF_TRUSTED = 15.0
FOLDS = 2
SLICE = 1 << 20
PREFIXES = (4, 5, 6, 7, 8, 9)
FULL_COUNT = 4

# Words for groups of people; words of one line can replace each other.
IDENTITY_TERMS = """
muslim christian jewish hindu buddhist sikh atheist catholic
muslims christians jews hindus buddhists sikhs atheists catholics
gay lesbian straight bisexual transgender queer
women men girls boys
woman man girl boy
black white asian latino african european arab hispanic
american mexican chinese indian german french polish turkish russian nigerian
immigrant refugee foreigner citizen
immigrants refugees foreigners citizens
disabled blind deaf autistic elderly young
"""
_REPLACEMENT = {
    word: line.split()[(i + 1) % len(line.split())]
    for line in IDENTITY_TERMS.strip().splitlines()
    for i, word in enumerate(line.split())
}
_IDENTITY = re.compile(r"\b(" + "|".join(_REPLACEMENT) + r")\b", re.IGNORECASE)


def swap_identities(text: str) -> str:
    """The text with each group named in it replaced by the next of its line."""
    return _IDENTITY.sub(lambda found: _REPLACEMENT[found[0].lower()], text)


def word_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document number, feature hash and count of every feature, by document."""
    parts = []
    for block in tb.blocks(texts):
        words = tb.words(block, tb.lower(block.data), tb.IS_LETTER)
        length = words.end - words.start
        docs, hashes = [words.doc], [words.hashes()]
        for size in PREFIXES:
            longer = length > size
            docs.append(words.doc[longer])
            hashes.append(words.hashes(size)[longer])
        key = np.concatenate(docs).astype(np.uint64) << np.uint64(48) | np.concatenate(hashes) >> np.uint64(16)
        key, count = np.unique(key, return_counts=True)
        parts.append(((key >> np.uint64(48)).astype(np.int64) + block.first, (key & np.uint64((1 << 48) - 1)).astype(np.int64), count))
    if not parts:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(np.concatenate(column) for column in zip(*parts))


def selected_features(texts: pa.Array, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document number, position in the sorted ``chosen`` and weight (0 to 1)."""
    parts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]
    if len(chosen):
        for block in tb.blocks(texts):
            words = tb.words(block, tb.lower(block.data), tb.IS_LETTER)
            length = words.end - words.start
            keys = []
            for size in (*PREFIXES, None):
                rows = slice(None) if size is None else length > size
                code = (words.hashes(size)[rows] >> np.uint64(16)).astype(np.int64)
                place = np.minimum(np.searchsorted(chosen, code), len(chosen) - 1)
                hit = chosen[place] == code
                keys.append(words.doc[rows][hit] * len(chosen) + place[hit])
            key, count = np.unique(np.concatenate(keys), return_counts=True)
            parts[0].append(key // len(chosen) + block.first)
            parts[1].append(key % len(chosen))
            parts[2].append(np.minimum(count, FULL_COUNT) / FULL_COUNT)
    return tuple(np.concatenate(part) for part in parts)


@dataclass
class ToxicityModel:
    """Weights of the chosen features (sorted hashes) and a bias."""

    chosen: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Chance (0 to 1) that each text is toxic."""
        doc, place, value = selected_features(texts, self.chosen)
        margin = np.bincount(doc, value * self.weights[place], len(texts)) + self.bias
        return 1 / (1 + np.exp(-np.clip(margin, -500, 500)))


def minimum(loss, start: np.ndarray, steps: int = 60) -> np.ndarray:
    """Where a smooth convex function is least, by L-BFGS; ``loss`` gives its
    value and slope."""
    x, (value, slope) = start, loss(start)
    moves: list[tuple[np.ndarray, np.ndarray, float]] = []
    for _ in range(steps):
        way, shares = slope.copy(), []
        for moved, bent, scale in reversed(moves):
            shares.append(scale * (moved @ way))
            way -= shares[-1] * bent
        way *= 1 / (moves[-1][2] * (moves[-1][1] @ moves[-1][1])) if moves else 1 / max(1.0, np.linalg.norm(slope))
        for (moved, bent, scale), share in zip(moves, reversed(shares)):
            way += moved * (share - scale * (bent @ way))
        step, descent = 1.0, slope @ way
        after = loss(x - way)
        while after[0] > value - 1e-4 * step * descent and step > 1e-9:
            step /= 2
            after = loss(x - step * way)
        if after[0] >= value:
            break
        moved, bent = -step * way, after[1] - slope
        if moved @ bent > 0:
            moves = [*moves, (moved, bent, 1 / (moved @ bent))][-8:]
        gain, x, (value, slope) = value - after[0], x + moved, after
        if gain < 1e-4 * value:
            break
    return x


def _chance(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -500, 500)))


def _slices(features):
    """Feature triples in pieces, so that sums over them need little memory."""
    for at in range(0, len(features[0]), SLICE):
        yield tuple(column[at : at + SLICE] for column in features)


def _by_row(features, weights: np.ndarray, rows: int) -> np.ndarray:
    total = np.zeros(rows)
    for doc, place, value in _slices(features):
        total += np.bincount(doc, value * weights[place], rows)
    return total


def _by_feature(features, weights: np.ndarray, size: int) -> np.ndarray:
    total = np.zeros(size)
    for doc, place, value in _slices(features):
        total += np.bincount(place, value * weights[doc], size)
    return total


def _trust(features, labels: np.ndarray, kept: np.ndarray, size: int) -> np.ndarray:
    """Scale of each feature, 0 to 1: how sure the labels of its ``kept``
    documents make it that the feature has to do with the label."""
    toxic, clean = np.zeros(size), np.zeros(size)
    for doc, place, _ in _slices(features):
        toxic += np.bincount(place, (kept * labels)[doc], size)
        clean += np.bincount(place, (kept * (1 - labels))[doc], size)
    rate, evidence = labels[kept].mean(), np.zeros(size)
    for count, share in ((toxic, rate), (clean, 1 - rate)):
        seen = count > 0
        evidence[seen] += 2 * count[seen] * np.log(count[seen] / (toxic + clean)[seen] / share)
    return np.maximum(evidence, 0) / (np.maximum(evidence, 0) + HALF_TRUSTED)


def _weights(features, changes, labels: np.ndarray, kept: np.ndarray, longer: np.ndarray, fairness: float) -> np.ndarray:
    """A weight for each feature, learned from the ``kept`` rows, and the bias last."""
    size, rows, n = len(longer), len(labels), kept.sum()
    scale = _trust(features, labels, kept, size) * longer
    named = max(1, (kept & (np.bincount(changes[0], minlength=rows) > 0)).sum())

    def loss(x: np.ndarray) -> tuple[float, np.ndarray]:
        w = x[:-1] * scale
        margin = _by_row(features, w, rows) + x[-1]
        error = kept * (_chance(margin) - labels) / n
        shift = kept * _by_row(changes, w, rows)
        slope = _by_feature(features, error, size) + 2 * fairness / named * _by_feature(changes, shift, size)
        total = kept @ (np.logaddexp(0, margin) - labels * margin) / n + fairness * (shift @ shift) / named
        return total + PENALTY / 2 * (x[:-1] @ x[:-1]), np.append(slope * scale + PENALTY * x[:-1], error.sum())

    rate = labels[kept].mean()
    return minimum(loss, np.append(np.zeros(size), np.log(rate / (1 - rate)))) * np.append(scale, 1)


def _calibration(margin: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Factor and offset that turn margins of unseen rows into log odds.

    Targets are one row short of certain, which keeps the factor finite.
    """
    toxic = labels.sum()
    target = np.where(labels == 1, (toxic + 1) / (toxic + 2), 1 / (len(labels) - toxic + 2))

    def loss(x: np.ndarray) -> tuple[float, np.ndarray]:
        z = x[0] * margin + x[1]
        error = _chance(z) - target
        return np.mean(np.logaddexp(0, z) - target * z), np.array([error @ margin, error.sum()]) / len(labels)

    factor, offset = minimum(loss, np.array([1.0, 0.0]))
    return (factor, offset) if factor > 0 else (1.0, 0.0)


def _swapped(texts: pa.Array) -> pa.Array:
    """The counterfactual of each text that names a group; null for others."""
    return pa.array([swap_identities(text) if text and _IDENTITY.search(text) else None for text in texts.to_pylist()], pa.string())


def fit(texts: pa.Array, labels: np.ndarray, chosen: np.ndarray, fairness: float = 10.0) -> ToxicityModel:
    """Logistic regression plus ``fairness`` times the mean squared change of
    the score margin when the groups named in a text are swapped."""
    features, swapped = selected_features(texts, chosen), selected_features(_swapped(texts), chosen)
    return ToxicityModel(chosen, *fit_features(features, swapped, labels, np.ones(len(chosen)), fairness))


def fit_features(features, swapped, labels: np.ndarray, copies: np.ndarray, fairness: float = 10.0) -> tuple[np.ndarray, float]:
    """Weights and bias from feature triples, as in ``fit``.

    ``swapped`` holds those of the counterfactual of each document that names a
    group, under the document's number.  A feature stands for as many equal ones
    as ``copies`` says, each of which gets its weight.
    """
    labels, size, longer = np.asarray(labels, float), len(copies), np.sqrt(copies)
    rate = labels.mean() if len(labels) else 0.0
    if not 0 < rate < 1:
        rate = np.clip(rate, 1e-4, 1 - 1e-4)
        return np.zeros(size), float(np.log(rate / (1 - rate)))
    names_group = np.bincount(swapped[0], minlength=len(labels)) > 0
    own = names_group[features[0]]
    changes = tuple(np.concatenate([a[own], b]) for a, b in zip(features, (*swapped[:2], -swapped[2])))
    # Rows of both labels are dealt evenly to the folds.
    fold = np.empty(len(labels), int)
    fold[np.argsort(labels, kind="stable")] = np.arange(len(labels)) % FOLDS
    unseen = np.zeros(len(labels))
    for part in range(FOLDS):
        kept = fold != part
        if 0 < labels[kept].mean() < 1:
            x = _weights(features, changes, labels, kept, longer, fairness)
            unseen += ~kept * (_by_row(features, x[:-1], len(labels)) + x[-1])
    factor, offset = _calibration(unseen, labels)
    x = _weights(features, changes, labels, np.ones(len(labels), bool), longer, fairness)
    # ``x`` is the sum over the equal features.
    return factor * x[:-1] / copies, float(factor * x[-1] + offset)


def feature_groups(sample: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All features of ``sample``, those that are alike in one group.

    Features are alike if they have equal values in all rows, as the first
    letters of a rare word do.  A row adds a hash of itself and the value to the
    feature's code, so equal codes tell.  Returns the sorted feature hashes, the
    group of each, and the place of each group's first feature, rising.
    """

    def codes(batches):
        for batch in batches:
            found = []
            for side, name in enumerate(("text", "other")):
                doc, feature, count = word_features(batch.column(name))
                value = (np.minimum(count, FULL_COUNT) + side * (FULL_COUNT + 1)).astype(np.uint64)
                row = batch.column("row").to_numpy().view(np.uint64)[doc]
                found.append((feature, tb.mix(row + tb.mix(value << np.uint64(40)))))
            feature, code = (np.concatenate(part) for part in zip(*found))
            order = np.argsort(feature, kind="stable")
            feature, first = np.unique(feature[order], return_index=True)
            code = np.bitwise_xor.reduceat(code[order], first) if len(first) else code
            yield pa.RecordBatch.from_arrays([pa.array(feature), pa.array(code.view(np.int64))], ["feature", "code"])

    found = sample.mapInArrow(codes, "feature long, code long").groupBy("feature").agg(F.bit_xor("code").alias("code")).toArrow().sort_by("feature")
    _, first, group = np.unique(found["code"].to_numpy(), return_index=True, return_inverse=True)
    return found["feature"].to_numpy(), np.argsort(np.argsort(first))[group], np.sort(first)


def learn(documents: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Learn from at most ``rows`` labelled documents.

    The sample is checkpointed, since it is read once to list its features and
    once to encode it; only encoded rows reach the driver, with one feature for
    all that are alike.
    """

    def with_swapped(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, _swapped(batch.column("text"))], ["text", "label", "row", "other"])

    workspace(documents.sparkSession)
    sample = labelled_sample(documents, labels, "toxic", rows).select("text", "label", F.xxhash64(F.monotonically_increasing_id()).alias("row"))
    sample = sample.mapInArrow(with_swapped, "text string, label int, row long, other string").checkpoint()
    chosen, group, first = feature_groups(sample)
    leaders = chosen[first]

    def encode(batches):
        for batch in batches:
            columns = [batch.column("label")]
            for name in ("text", "other"):
                doc, place, value = selected_features(batch.column(name), leaders)
                cuts = np.searchsorted(doc, np.arange(len(batch) + 1))
                for part, kind in ((place, "<i4"), (value, "<f4")):
                    columns.append(pa.array([part[a:b].astype(kind).tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()))
            yield pa.RecordBatch.from_arrays(columns, ["label", "place", "value", "other_place", "other_value"])

    found = sample.mapInArrow(encode, "label int, place binary, value binary, other_place binary, other_value binary").toArrow()

    def triples(place: str, value: str):
        places, values = (
            np.concatenate([np.zeros(0, kind), *(np.frombuffer(b"".join(chunk.to_pylist()), kind) for chunk in found[name].chunks)])
            for name, kind in ((place, "<i4"), (value, "<f4"))
        )
        sizes = pc.binary_length(found[place]).to_numpy() // 4
        return np.repeat(np.arange(len(sizes), dtype=np.int32), sizes), places, values

    weights, bias = fit_features(triples("place", "value"), triples("other_place", "other_value"), found["label"].to_numpy(), np.bincount(group, minlength=len(first)))
    return ToxicityModel(chosen, weights[group], bias)


def score(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the chance from 0 to 1 that ``text`` is toxic, to every
    row.  A null or empty text gets the score of a text without evidence; a
    ``score`` column that is already there is replaced."""

    @F.arrow_udf("double")
    def chance(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts))

    return documents.withColumn("score", chance.asNondeterministic()("text"))


def document_toxicity(spark: SparkSession, tables_dir: str, cut: float = 0.3) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labels.

    Columns: doc_id, held_out (not used for learning), score, predicted (1 from
    a score of ``cut``, else 0).
    """
    ship_package(spark)
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels")
    model = learn(documents, labels.where(~held_out(F.col("doc_id"), 4, 2)))
    found = score(documents.withColumn("held_out", held_out(F.col("doc_id"), 4, 2)), model)
    return found.select("doc_id", "held_out", "score", (F.col("score") >= cut).cast("int").alias("predicted"))
