"""Learned operators: held-out accuracy on small made-up texts."""

import random

import pyarrow as pa
import pytest
from commentflow.llm import language_id, quality, toxicity

WORDS = {
    "en": "the quick house stands with many windows where children thought about their weather".split(),
    "de": "das schnelle haus steht mit vielen fenstern wo kinder über ihr wetter nachgedacht haben".split(),
    "fr": "la maison rapide se trouve avec beaucoup de fenêtres où les enfants pensaient au temps".split(),
    "es": "la casa rápida está con muchas ventanas donde los niños pensaban sobre el tiempo".split(),
}
ODD = [(900, None), (901, ""), (902, "  \n"), (903, "12 34 !?"), (904, "the house " * 60_000), (905, "日本語 emoji 🙂"), (905, "日本語 emoji 🙂")]


def _text(rng, code, n=12):
    return " ".join(rng.choice(WORDS[code]) for _ in range(n))


def test_languages_of_unseen_texts(spark):
    rng = random.Random(1)
    rows = [(i, _text(rng, code), code) for i, code in enumerate(list(WORDS) * 40)]
    model = language_id.learn(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    unseen = [(i, _text(rng, code), code) for i, code in enumerate(list(WORDS) * 10)]
    docs = spark.createDataFrame(unseen + [(*row, None) for row in ODD], "doc_id long, text string, score string")
    found = {row["doc_id"]: row for row in language_id.identify(docs, model).collect()}
    assert sum(found[i]["lang_pred"] == code for i, _, code in unseen) >= 38
    assert all(0 <= row["score"] <= 1 for row in found.values())
    assert [found[i]["lang_pred"] for i in (900, 901, 902, 903)] == ["und"] * 4
    assert found[904]["lang_pred"] == "en"


def test_language_model_without_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    model = language_id.learn(empty)
    assert language_id.identify(empty, model).count() == 0
    assert model.predict(pa.array(["the house"]))[0].tolist() == ["und"]


def _quality_rows(rng):
    rows = []
    for i in range(240):
        text, good = _text(rng, rng.choice(list(WORDS)), 30), i % 3 > 0
        if not good:
            text = rng.choice([text.replace(" ", "%%% "), text.upper().replace(" ", "!! "), " ".join([text.split()[0]] * 30)])
        rows.append((i, text, int(good)))
    return rows


def test_quality_of_unseen_texts(spark):
    rows = _quality_rows(random.Random(2))
    docs = spark.createDataFrame([(i, text) for i, text, _ in rows] + ODD, "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows[:160]] + [(5, None), (7777, 1)], "doc_id long, quality int")
    found = {row["doc_id"]: row["score"] for row in quality.score(docs, quality.learn(docs, labels)).collect()}
    assert sum((found[i] >= 0.5) == bool(y) for i, _, y in rows[160:]) >= 77
    assert all(0 <= score <= 1 for score in found.values())


@pytest.mark.parametrize("label, kept", [(1, True), (0, False), (None, True)])
def test_quality_with_one_kind_of_label(spark, label, kept):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, label)], "doc_id long, quality int")
    assert (quality.score(docs, quality.learn(docs, labels)).first()["score"] >= 0.5) is kept


def _toxic_rows(rng, n):
    """Made-up sentences; those that name one group are mostly abusive."""
    rows = []
    for i in range(n):
        toxic = i % 3 == 0
        words = _text(rng, "en", 15).split()
        if toxic:
            words[3:5] = ["stupid", "idiot"]
        if toxic or i % 30 == 1:
            words[7] = "muslims"
        rows.append((i, " ".join(words), int(toxic)))
    return rows


def test_toxicity_ignores_which_group_is_named(spark):
    rows = _toxic_rows(random.Random(3), 300)
    docs = spark.createDataFrame([row[:2] for row in rows] + ODD, "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id long, toxic int")
    model = toxicity.learn(docs, labels)
    neutral, abuse = model.scores(pa.array(["the muslims thought about their weather", "you stupid idiot"]))
    swapped = model.scores(pa.array(["the christians thought about their weather"]))[0]
    assert neutral < 0.3 < abuse
    assert abs(neutral - swapped) < 0.1
    found = toxicity.score(docs, model).collect()
    assert len(found) == len(rows) + len(ODD) and all(0 <= row["score"] <= 1 for row in found)


def test_penalty_lowers_the_score_of_a_neutral_mention():
    rows = _toxic_rows(random.Random(4), 300)
    texts, labels = pa.array([row[1] for row in rows]), pa.array([row[2] for row in rows]).to_numpy()
    chosen = toxicity.np.unique(toxicity.word_features(pa.array(["muslims stupid"]))[1])
    mention = pa.array(["the muslims stands"])
    plain = toxicity.fit(texts, labels, chosen, fairness=0.0).scores(mention)[0]
    fair = toxicity.fit(texts, labels, chosen, fairness=10.0).scores(mention)[0]
    assert fair < plain / 2


def test_toxicity_without_labels(spark):
    docs = spark.createDataFrame([(1, None)], "doc_id long, text string")
    model = toxicity.learn(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.score(docs, model).first()["score"] < 0.3


def test_words_with_little_evidence_still_count():
    rng = random.Random(5)
    # Two made-up insults, each in three of sixty texts.
    texts = [_text(rng, "en") + {0: " you grumbler", 1: " you wobblehead"}.get(i // 3, "") for i in range(60)]
    labels = toxicity.np.array([int(i < 6) for i in range(60)])
    rows = pa.array(texts)
    model = toxicity.fit(rows, labels, toxicity.np.unique(toxicity.word_features(rows)[1]))
    scores = model.scores(pa.array(["a grumbler", "a wobblehead", "the quick house", ""]))
    assert min(scores[:2]) > 2 * max(scores[2:])


def test_features_alike_get_the_weights_that_they_get_apart(spark):
    rows = _toxic_rows(random.Random(6), 90)
    docs, labels = spark.createDataFrame([row[:2] for row in rows], "doc_id long, text string"), spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id long, toxic int")
    sample = toxicity.labelled_sample(docs, labels, "toxic", 1000).toArrow()
    texts = sample["text"].combine_chunks()
    apart = toxicity.fit(texts, sample["label"].to_numpy(), toxicity.np.unique(toxicity.word_features(texts)[1]))
    assert toxicity.learn(docs, labels).scores(texts) == pytest.approx(apart.scores(texts), abs=0.02)
