"""Language identification in two steps: family, then language.

Texts become hashed letter trigrams.  One linear support vector machine per
language family picks the family; inside it, one machine per pair of languages
votes, so closely related languages are told apart by what differs between
just those two.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentflow.llm import text_blocks as tb
from commentflow.llm.labelled import held_out
from commentflow.session import read_table, ship_package

SAMPLE_ROWS = 6_000
DIMENSIONS = 4096
UNDETERMINED = "und"

# ISO 639-1 codes by family; a language not listed is a family of its own.
FAMILIES = {
    "germanic": "en de nl af sv da no nb nn is fy lb",
    "romance": "fr es it pt ro ca gl oc",
    "slavic": "ru uk be bg mk sr hr bs sl cs sk pl",
    "baltic": "lt lv",
    "uralic": "fi et hu",
    "turkic": "tr az kk uz ky tk",
    "indo-aryan": "hi ur bn mr ne gu pa",
    "semitic": "ar he mt am",
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}


def trigram_features(texts: pa.Array) -> np.ndarray:
    """Square-rooted trigram counts of each text, scaled to length one.

    Letters are lower-cased and everything else counts as a word break; a text
    without letters has only zeros.
    """
    out = np.zeros((len(texts), DIMENSIONS), np.float32)
    for block in tb.blocks(texts, max_rows=256):
        data = np.where(tb.IS_LETTER[block.data], tb.lower(block.data), 32).astype(np.uint32)
        if len(data) < 3:
            continue
        code = data[:-2] | data[1:-1] << 8 | data[2:] << 16
        doc = np.repeat(np.arange(len(block.starts)), block.sizes)
        inside = (doc[2:] == doc[:-2]) & (data[1:-1] != 32)
        slot = (code * np.uint32(2654435761)) >> np.uint32(32 - 12)
        counts = np.bincount((doc[:-2] * DIMENSIONS + slot)[inside], minlength=len(block.starts) * DIMENSIONS)
        rows = np.sqrt(counts.reshape(-1, DIMENSIONS).astype(np.float32))
        length = np.linalg.norm(rows, axis=1, keepdims=True)
        out[block.first : block.first + len(rows)] = rows / np.maximum(length, 1e-9)
    return out


def fit_svm(x: np.ndarray, positive: np.ndarray, l2: float = 1e-4, steps: int = 200) -> np.ndarray:
    """Linear machine with squared hinge loss; the last weight is the bias."""
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    sign = np.where(positive, 1.0, -1.0).astype(x.dtype)
    share = np.where(positive, 0.5 / max(positive.sum(), 1), 0.5 / max((~positive).sum(), 1)).astype(x.dtype)
    w = ahead = np.zeros(x.shape[1], x.dtype)
    for step in range(steps):
        slack = np.maximum(0, 1 - sign * (x @ ahead))
        after = ahead + 0.25 * (x.T @ (2 * share * slack * sign) - l2 * ahead)
        ahead = after + step / (step + 3) * (after - w)
        w = after
    return w


@dataclass
class LanguageModel:
    """Machines for families, and for each pair of languages in a family."""

    families: list[str]
    members: dict[str, list[str]]
    family_weights: np.ndarray
    pair_weights: dict[tuple[str, str], np.ndarray]

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Language and score (0 to 1) per text; ``und`` and 0 without letters."""
        x = trigram_features(texts)
        x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
        language = np.full(len(x), UNDETERMINED, object)
        margin = np.zeros(len(x))
        if not self.families:
            return language, margin
        by_family = x @ self.family_weights.T
        chosen = by_family.argmax(axis=1)
        margin[:] = by_family.max(axis=1)
        for number, family in enumerate(self.families):
            rows = np.flatnonzero(chosen == number)
            codes = self.members[family]
            votes = np.zeros((len(rows), len(codes)))
            least = np.full((len(rows), len(codes)), np.inf)
            for i, j in combinations(range(len(codes)), 2):
                m = x[rows] @ self.pair_weights[codes[i], codes[j]]
                votes[:, i] += (m > 0) + 0.01 * np.tanh(m)
                votes[:, j] += (m <= 0) - 0.01 * np.tanh(m)
                least[:, i] = np.minimum(least[:, i], m)
                least[:, j] = np.minimum(least[:, j], -m)
            best = votes.argmax(axis=1)
            language[rows] = np.array(codes, object)[best]
            margin[rows] = np.minimum(margin[rows], least[np.arange(len(rows)), best])
        empty = np.array([not _has_letter(text) for text in texts])
        language[empty] = UNDETERMINED
        return language, np.where(empty, 0.0, 1 / (1 + np.exp(-3.0 * np.clip(margin, -50, 50))))


def _has_letter(text: pa.Scalar) -> bool:
    return any(map(str.isalpha, text.as_py() or ""))


def fit(x: np.ndarray, languages: np.ndarray) -> LanguageModel:
    """Learn all machines from trigram features and their languages."""
    family = np.array([FAMILY_OF.get(code, code) for code in languages], object)
    families = sorted(set(family))
    members = {name: sorted(set(languages[family == name])) for name in families}
    pairs = {}
    for codes in members.values():
        for first, second in combinations(codes, 2):
            rows = (languages == first) | (languages == second)
            pairs[first, second] = fit_svm(x[rows], languages[rows] == first)
    weights = [fit_svm(x, family == name) for name in families]
    return LanguageModel(families, members, np.array(weights), pairs)


def learn(documents: DataFrame, rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Learn from ``text`` and non-null ``lang`` of ``documents``.

    Takes about ``rows`` documents in all, the same number of each language,
    chosen by a hash of ``doc_id``; only their features reach the driver.
    """
    known = documents.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = {row["lang"]: row["count"] for row in known.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], {}, np.zeros((0, DIMENSIONS + 1)), {})
    share = F.create_map(*[F.lit(v) for code, n in sizes.items() for v in (code, min(1.0, rows / len(sizes) / n))])
    place = F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(1_000_000)) / 1e6

    @F.arrow_udf("binary")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array([row.astype(np.float16).tobytes() for row in trigram_features(texts)], pa.binary())

    taken = known.where(place < share[F.col("lang")]).select("lang", features("text").alias("x")).toArrow()
    x = np.frombuffer(b"".join(taken["x"].to_pylist()), np.float16).reshape(-1, DIMENSIONS)
    return fit(x.astype(np.float32), np.array(taken["lang"].to_pylist(), object))


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row, read from ``text`` alone.

    Columns of those names that are already there are replaced.
    """
    kind = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        language, score = model.predict(texts)
        return pa.StructArray.from_arrays([pa.array(language, pa.string()), pa.array(score)], fields=list(kind))

    found = documents.withColumn("_language", predict.asNondeterministic()("text"))
    return found.withColumns({name: F.col(f"_language.{name}") for name in ("lang_pred", "score")}).drop("_language")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones.

    Columns: doc_id, held_out (not used for learning), lang_pred, score.
    """
    ship_package(spark)
    documents = read_table(spark, tables_dir, "documents").withColumn("held_out", held_out(F.col("doc_id"), 3, 1))
    model = learn(documents.where(~F.col("held_out")))
    return identify(documents.select("doc_id", "held_out", "text"), model).drop("text")
