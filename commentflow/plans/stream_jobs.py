"""Streaming jobs: the change topic and the metric samples read as streams.

Each job runs its query to the end of the available input
(``availableNow``) and returns the resulting table.  ``root`` is where the
sink tables and the stream checkpoint live; rerunning with the same root
resumes instead of starting over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentflow.operators import classifier
from commentflow.operators.tokenize import load_vocab, tokenize
from commentflow.plans.model_jobs import PARAMS
from commentflow.session import path_exists, read_table, run_folder
from commentflow.sources import lake
from commentflow.streaming import alert_stream as ast
from commentflow.streaming import change_stream as cs


def stream_source(spark: SparkSession, tables_dir: str, root: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Every distinct record of the change topic, read as a stream."""
    root = root or run_folder(spark, "stream_source")
    cs.start_source(cs.file_source(spark, tables_dir, "comment_changes", max_files_per_trigger), root).awaitTermination()
    return cs.read_records(spark, root)


def stream_tokenize(spark: SparkSession, tables_dir: str, root: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """The stream staging table kept from the change topic."""
    root = root or run_folder(spark, "stream_tokenize")
    vocab = load_vocab(read_table(spark, tables_dir, "wordpiece_vocab"))
    cs.start_tokenize(cs.file_source(spark, tables_dir, "comment_changes", max_files_per_trigger), root, vocab).awaitTermination()
    return cs.read_staging(spark, root)


def change_lag(spark: SparkSession, tables_dir: str, root: str | None = None,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Per minute, how long changes took to be captured and to reach the topic."""
    root = root or run_folder(spark, "change_lag")
    cs.start_lags(cs.file_source(spark, tables_dir, "comment_changes", max_files_per_trigger), root).awaitTermination()
    return cs.read_lags(spark, root)


def comment_classifier(spark: SparkSession, lake_root: str, vocab: dict, path: str, encoder=None) -> classifier.Classifier:
    """The classifier saved at ``path``; if there is none, one is trained on the
    labelled comments of the lake's latest snapshots and saved there."""
    if not path_exists(spark, f"{path}/_SUCCESS"):
        comments = lake.snapshot_rows(*lake.read_lake(spark, lake_root)).where(F.col("labels").isin(0, 1))
        learned = classifier.train(tokenize(comments.select("labels", "comment_text"), vocab), PARAMS, encoder)
        classifier.save(spark, learned, path)
    return classifier.load(spark, path, encoder)


def stream_scores(spark: SparkSession, lake_root: str, tables_dir: str, root: str | None = None, encoder=None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """A toxicity score for each comment of the change topic, as it arrives.

    ``lake_root`` holds the lake tables as folders.  The model is kept in
    ``root/model``: a restart scores with it and learns nothing anew.
    ``encoder`` is an optional pretrained encoder (see ``model.encode_features``).
    """
    root = root or run_folder(spark, "stream_scores")
    vocab = load_vocab(read_table(spark, tables_dir, "wordpiece_vocab"))
    model = comment_classifier(spark, lake_root, vocab, f"{root}/model", encoder)
    stream = cs.file_source(spark, tables_dir, "comment_changes", max_files_per_trigger)
    cs.start_scores(stream, root, vocab, model).awaitTermination()
    return cs.read_scores(spark, root)


def alerts_stream(spark: SparkSession, tables_dir: str, root: str | None = None,
                  max_files_per_trigger: int | None = None, complete: bool = True) -> DataFrame:
    """The three alert rules evaluated continuously over streamed samples.

    While more samples are to come, pass ``complete=False``: then only ticks whose
    samples have all arrived are emitted, and the next run goes on from there."""
    root = root or run_folder(spark, "alerts_stream")
    ast.run(cs.file_source(spark, tables_dir, "node_samples", max_files_per_trigger), root, complete=complete)
    return ast.read_alerts(spark, root)
