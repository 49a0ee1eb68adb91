import math

from pyspark.sql import functions as F

from commentflow.operators import dataset as ds
from commentflow.operators import evaluation as ev
from commentflow.plans import model_jobs as mj


def _rows(spark, n, parts=1):
    data = [(i % 2, [101, i % 7, i % 5, 102], [1, 1, 1, 1]) for i in range(n)]
    return spark.createDataFrame(data, "labels bigint, input_ids array<int>, attention_mask array<int>") \
        .repartition(parts)


def _multiset(df):
    return sorted((r.split, r.labels, tuple(r.input_ids)) for r in df.collect())


def test_split_sizes_and_independence_of_partitioning(spark):
    a = ds.split(_rows(spark, 130, 1))
    b = ds.split(_rows(spark, 130, 7))
    counts = dict(a.groupBy("split").count().collect())
    assert counts == {"test": math.ceil(0.3 * 130), "train": 130 - math.ceil(0.3 * 130)}
    assert _multiset(a) == _multiset(b)
    assert _multiset(a) != _multiset(ds.split(_rows(spark, 130, 3), seed=1))


def test_batches_of_64_keep_the_short_last_one(spark):
    rows = ds.split(_rows(spark, 130), test_share=0)
    sizes = sorted(r[1] for r in ds.batches(rows).groupBy("batch_id").count().collect())
    assert sizes == [2, 64, 64]


def test_pad_to_the_longest_row_of_the_batch(spark):
    df = spark.createDataFrame([("train", 0, 0, [101, 102], [1, 1]), ("train", 0, 1, [101, 7, 102], [1, 1, 1]),
                                ("train", 1, 0, [101, 102], [1, 1])],
                               "split string, batch_id bigint, labels bigint, input_ids array<int>, attention_mask array<int>")
    out = {(r.batch_id, r.labels): (r.input_ids, r.attention_mask) for r in ds.pad(df).collect()}
    assert out[(0, 0)] == ([101, 102, 0], [1, 1, 0])
    assert out[(1, 0)] == ([101, 102], [1, 1])


def test_classifier_beats_the_quality_bar(spark, sf01):
    scored = mj.train_head(spark, sf01)
    r = ev.exact_auc(scored.withColumn("g", F.lit(1)), ["g"], "score").first()
    assert r.positives >= 20 and r.auc >= 0.75


def test_training_run_records_metrics(spark, sf01, tmp_folder):
    (m,) = mj.training_run(spark, sf01, runs_root=f"{tmp_folder}/runs").collect()
    assert m.epoch == 1 and m.n_val == math.ceil(0.3 * (m.n_train + m.n_val))
    assert 0 < m.train_loss < 10 and 0 < m.val_loss < 10 and m.val_auc >= 0.75
    w = spark.read.parquet(f"{tmp_folder}/runs/weights").where(F.col("run_id") == m.run_id)
    assert w.count() > 1


def test_encoder_and_head_shapes(spark, sf001):
    out = mj.head_forward(spark, sf001).collect()
    assert out and all(r.logit == r.logit for r in out)
    feats = mj.encode_features(spark, sf001).first().features
    assert len(feats) == 768


def test_gradient_matches_finite_differences():
    import numpy as np

    from commentflow.operators.model import batch_loss_and_gradient

    rng = np.random.default_rng(3)
    index = {t: i for i, t in enumerate([5, 9, 12, 40])}
    ids = [[101, 5, 9, 102], [101, 12, 12, 7, 102], [101, 102], [101, 40, 5, 102]]
    y = np.array([1.0, 0.0, 0.0, 1.0])
    w, b = rng.normal(size=4), 0.3
    keep = rng.uniform(0.5, 1.5, size=sum(len({t for t in a if t in index}) for a in ids))
    loss, gw, gb = batch_loss_and_gradient(ids, y, index, w, b, keep)
    eps = 1e-6
    for j in range(4):
        d = np.zeros(4)
        d[j] = eps
        up = batch_loss_and_gradient(ids, y, index, w + d, b, keep)[0]
        down = batch_loss_and_gradient(ids, y, index, w - d, b, keep)[0]
        assert abs((up - down) / (2 * eps) - gw[j]) < 1e-6
    up = batch_loss_and_gradient(ids, y, index, w, b + eps, keep)[0]
    down = batch_loss_and_gradient(ids, y, index, w, b - eps, keep)[0]
    assert abs((up - down) / (2 * eps) - gb) < 1e-6


def test_exact_auc_agrees_with_mllib_without_binning(spark, sf01):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    lg = ev.dedupe_logged(spark.read.parquet(f"{sf01}/eval_logits.parquet")).where("split = 'val'")
    mine = ev.exact_auc(lg.withColumn("g", F.lit(1)), ["g"], "logit").first().auc
    ml = BinaryClassificationEvaluator(rawPredictionCol="logit", labelCol="label", numBins=0).evaluate(
        lg.select(F.col("logit"), F.col("labels").cast("double").alias("label")))
    assert abs(mine - ml) < 1e-12


def test_head_gradients_match_finite_differences():
    import numpy as np

    from commentflow.operators.model import HeadWeights, head_loss_and_gradients

    rng = np.random.default_rng(5)
    h = HeadWeights.init(seed=1, dim=4, hidden=6)
    for p in ("w1", "b1", "w2", "b2"):
        setattr(h, p, getattr(h, p).astype(np.float64))
    x, y = rng.normal(size=(5, 4)), np.array([1.0, 0.0, 1.0, 0.0, 0.0])
    keep = (rng.random((5, 4)) > 0.3) / 0.7
    _, grads = head_loss_and_gradients(x, y, h, keep)
    eps = 1e-6
    for p in ("w1", "b1", "w2", "b2"):
        base = getattr(h, p)
        for idx in list(np.ndindex(base.shape))[:6]:
            up, down = base.copy(), base.copy()
            up[idx] += eps
            down[idx] -= eps
            setattr(h, p, up)
            lu = head_loss_and_gradients(x, y, h, keep)[0]
            setattr(h, p, down)
            ld = head_loss_and_gradients(x, y, h, keep)[0]
            setattr(h, p, base)
            assert abs((lu - ld) / (2 * eps) - grads[p][idx]) < 1e-6


def test_distributed_head_training_lowers_the_loss(spark):
    import numpy as np

    from commentflow.operators.model import HeadWeights, head_loss_and_gradients, train_head_epoch

    rng = np.random.default_rng(0)
    x = rng.normal(size=(640, 8)).astype(np.float32)
    y = (x[:, 0] + 0.5 * x[:, 1] > 0).astype(int)
    rows = [(i // 64, int(y[i]), x[i].tolist()) for i in range(len(y))]
    df = spark.createDataFrame(rows, "batch_id bigint, labels bigint, features array<float>")
    h = HeadWeights.init(seed=2, dim=8, hidden=16)
    before = head_loss_and_gradients(x.astype(np.float64), y.astype(np.float64), h)[0]
    for epoch in range(5):
        h, _ = train_head_epoch(df, h, lr1=0.01, lr2=0.01, dropout=0.0, seed=epoch, shards=3)
    after = head_loss_and_gradients(x.astype(np.float64), y.astype(np.float64), h)[0]
    assert after < before


def test_head_training_encodes_rows_where_it_trains_on_them(spark, tmp_folder):
    import os

    import numpy as np

    from commentflow.operators.model import HeadWeights, encode_features, train_head_epoch

    def encoder(ids, mask):
        from pyspark import TaskContext

        open(f"{tmp_folder}/{TaskContext.get().partitionId()}", "w").close()
        return np.stack([ids[:, 0] / 100, mask.sum(axis=1)], axis=1)

    rows = [(i // 64, i % 2, [i % 90, 5], [1, i % 2]) for i in range(640)]
    df = spark.createDataFrame(
        rows, "batch_id bigint, labels bigint, input_ids array<int>, attention_mask array<int>").coalesce(1)
    h = HeadWeights.init(seed=2, dim=2, hidden=4)
    learned, loss = train_head_epoch(df, h, lr1=0.01, lr2=0.01, dropout=0.0, shards=8, encoder=encoder)
    assert len(os.listdir(tmp_folder)) > 1  # the rows come from one task and are encoded in several
    same, same_loss = train_head_epoch(encode_features(df, encoder), h, lr1=0.01, lr2=0.01, dropout=0.0, shards=8)
    assert abs(loss - same_loss) < 1e-6
    for name in ("w1", "b1", "w2", "b2"):
        assert np.allclose(getattr(learned, name), getattr(same, name), atol=1e-5)
        assert not np.allclose(getattr(learned, name), getattr(h, name), atol=1e-5)


def test_frozen_head_training_shuffles_no_vectors(spark, sf01, monkeypatch):
    plans = []
    frame = type(spark.range(1))
    run = frame.mapInPandas

    def noted(df, *args, **kwargs):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return run(df, *args, **kwargs)

    monkeypatch.setattr(frame, "mapInPandas", noted)
    scores = mj.train_frozen_head(spark, sf01)
    (plan,) = plans
    assert plan.index("encode(") < plan.index("RepartitionByExpression")
    assert all(0 <= r.score <= 1 for r in scores.collect())


def test_exact_auc_equals_counting_pairs(spark):
    scores = [-1e300, -7.5, -7.4999, -1e-9, 0.0, -0.0, 1e-9, 0.25, 0.2500001, 3.0, 3.0, 40.0, 1e300,
              float("inf"), float("-inf")]
    rows = [(g, s, (i * 7 + g) % 3 % 2) for g in (0, 1) for i, s in enumerate(scores * 2)]
    found = {r.g: r.auc for r in ev.exact_auc(
        spark.createDataFrame(rows, "g int, s double, labels int"), ["g"], "s").collect()}
    for g in (0, 1):
        good = [s for k, s, y in rows if k == g and y == 1]
        bad = [s for k, s, y in rows if k == g and y == 0]
        wins = sum((a > b) + (a == b) / 2 for a in good for b in bad)
        assert abs(found[g] - wins / (len(good) * len(bad))) < 1e-12


def test_every_training_token_has_a_weight(spark):
    from commentflow.operators.model import initial_model

    rows = [(1, [101, 7, 8, 102])] * 20 + [(0, [101, 8, 9, 102])] * 20 + [(0, [101, 30, 102])]
    model = initial_model(spark.createDataFrame(rows, "labels int, input_ids array<int>"))
    weight = dict(zip(model.tokens.tolist(), model.weights))
    assert sorted(weight) == [7, 8, 9, 30]
    assert weight[7] > 0.5 and weight[9] < -0.5 and -0.2 < weight[30] < 0


def test_a_given_encoder_supplies_the_features(spark):
    import numpy as np

    from commentflow.operators.model import encode_features

    def first_position(ids, mask):
        return np.stack([ids[:, 0], mask.sum(axis=1)], axis=1)

    rows = spark.createDataFrame([([5, 6], [1, 1, 1]), ([7, 8, 9], [1])], "input_ids array<int>, attention_mask array<int>")
    assert {tuple(r.features) for r in encode_features(rows, first_position).collect()} == {(5.0, 2.0), (7.0, 1.0)}
    assert all(len(r.features) == 768 for r in encode_features(rows).collect())


def test_training_leaves_the_production_table_as_it_is(spark, sf001, tmp_folder):
    from commentflow.plans import staging_jobs

    rows = staging_jobs.clean_table(spark, sf001).where(F.col("labels") == 1)
    before = staging_jobs.write_production(rows).count()
    mj.training_run(spark, sf001, runs_root=f"{tmp_folder}/runs_apart")
    assert spark.table("production.table_clean").count() == before


def test_permutations_are_one_to_one_and_differ_by_seed():
    import numpy as np

    from commentflow.operators.dataset import permuted

    for size in (1, 2, 3, 64, 65, 1000, 4097):
        places = permuted(np.arange(size), size, (0, 1))
        assert sorted(places) == list(range(size))
        assert np.array_equal(permuted(np.array([size - 1]), size, (0, 1)), places[-1:])
    # Neighbours end up in unrelated batches, and each epoch has its own order.
    first, second = permuted(np.arange(4096), 4096, (0, 1)), permuted(np.arange(4096), 4096, (0, 2))
    for places in (first, second):
        counts = np.histogram2d(np.arange(4096) // 512, places // 512, bins=8)[0]
        assert ((counts - 64) ** 2 / 64).sum() < 100
        assert np.mean(places[1:] // 64 == places[:-1] // 64) < 0.05
    assert np.mean(first == second) < 0.01


def test_batches_sort_nothing_anew(spark, sf001):
    from commentflow.operators import dataset as ds
    from commentflow.plans import staging_jobs

    numbered = ds.split(staging_jobs.clean_table(spark, sf001))
    plans = [df._jdf.queryExecution().executedPlan().toString() for df in (numbered, ds.batches(numbered))]
    assert plans[0].count("Exchange") == plans[1].count("Exchange") and plans[0].count("Sort ") == plans[1].count("Sort ")
