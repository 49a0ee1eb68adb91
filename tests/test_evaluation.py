import itertools
import math

from pyspark.sql import functions as F

from commentflow.operators import evaluation as ev


def test_auc_counts_ties_half(spark):
    df = spark.createDataFrame([("r", 1, 0.4), ("r", 1, 0.8), ("r", 0, 0.1), ("r", 0, 0.4), ("r", 0, 0.45),
                                ("one", 1, 0.3)], "g string, labels int, s double")
    res = {r.g: r for r in ev.exact_auc(df, ["g"], "s").collect()}
    assert res["r"].auc == 0.75 and res["one"].auc is None


def test_auc_equals_pair_counting(spark, sf01):
    lg = ev.dedupe_logged(spark.read.parquet(f"{sf01}/eval_logits.parquet")).where("split = 'val'")
    rows = lg.select("labels", "logit").collect()
    pos = [r.logit for r in rows if r.labels == 1]
    neg = [r.logit for r in rows if r.labels != 1]
    want = sum((p > n) + 0.5 * (p == n) for p, n in itertools.product(pos, neg)) / (len(pos) * len(neg))
    (got,) = ev.exact_auc(lg.withColumn("g", F.lit(1)), ["g"], "logit").select("auc").first()
    assert abs(got - want) < 1e-12


def test_loss_and_threshold_edges(spark):
    df = spark.createDataFrame([(0.0, 0), (1000.0, 0), (-1000.0, 1), (math.log(0.45 / 0.55), 1)],
                               "z double, y int")
    out = df.select(ev.bce(F.col("z"), F.col("y").cast("double")).alias("l")).collect()
    assert abs(out[0].l - math.log(2)) < 1e-12 and out[1].l == 1000.0 and out[2].l == 1000.0
    preds = ev.scored(df, "z").collect()
    assert preds[3].prediction == 0 and abs(preds[3].score - 0.45) < 1e-12


def test_epoch_loss_is_a_mean_of_batch_means(spark):
    df = spark.createDataFrame([("r", 1, 0, 0.0, 0), ("r", 1, 0, 0.0, 0), ("r", 1, 1, 1000.0, 0)],
                               "run_id string, epoch int, batch_no int, logit double, labels int")
    (r,) = ev.batch_mean_loss(df, ["run_id", "epoch"]).collect()
    assert abs(r.loss - (math.log(2) + 1000.0) / 2) < 1e-9 and r.batches == 2 and r.rows == 3
