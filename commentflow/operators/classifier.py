"""The toxicity classifier as one object to train, save, load and score with.

Without an encoder it is the linear model over tokens; with a pretrained one, it
is the head on that encoder's features.  Saved models hold learned numbers only,
so the caller passes the encoder again when loading.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable, Optional, Union

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentflow.operators import dataset as ds
from commentflow.operators import model as mdl
from commentflow.operators.evaluation import sigmoid

Encoder = Callable[[np.ndarray, np.ndarray], np.ndarray]
SAVED = "name string, shape array<bigint>, start bigint, values array<double>"
_CHUNK = 1 << 16


@dataclass
class Classifier:
    model: Union[mdl.EvidenceModel, mdl.HeadWeights]
    encoder: Optional[Encoder] = None


def train(rows: DataFrame, params: dict, encoder: Encoder | None = None) -> Classifier:
    """Learn from all ``rows`` (``labels`` of 0 or 1, ``input_ids``,
    ``attention_mask``).  ``params`` has epochs, batch_size, seed, dropout and the
    rates and priors of the model."""
    seed = params["seed"]
    numbered = ds.split(rows, seed, test_share=0)
    model = mdl.HeadWeights.init(seed) if encoder else mdl.initial_model(numbered, params["smoothing"], params["doubt"])
    if numbered.isEmpty():
        return Classifier(model, encoder)
    for epoch in range(1, params["epochs"] + 1):
        batched = ds.batches(numbered, seed, epoch, params["batch_size"])
        if encoder:
            model, _ = mdl.train_head_epoch(batched, model, params["lr_weights"], params["lr_bias"],
                                            params["dropout"], seed + epoch, encoder=encoder)
        else:
            model, _ = mdl.train_epoch(batched, model, params["lr_weights"], params["dropout"], seed + epoch, lr_bias=params["lr_bias"])
    return Classifier(model, encoder)


def with_score(rows: DataFrame, classifier: Classifier) -> DataFrame:
    """Add ``score``, the probability of label 1, from ``input_ids`` and
    ``attention_mask``."""
    if classifier.encoder:
        logits = mdl.head_forward(mdl.encode_features(rows, classifier.encoder), classifier.model).drop("features")
    else:
        logits = mdl.logits(rows, classifier.model)
    return logits.withColumn("score", sigmoid(F.col("logit"))).drop("logit")


def save(spark: SparkSession, classifier: Classifier, path: str) -> None:
    """Write the learned numbers as the Parquet table ``path``, replacing it."""
    names = mdl.HEAD_PARAMS if classifier.encoder else ("tokens", "weights", "bias")
    rows = []
    for name in names:
        values = np.asarray(getattr(classifier.model, name), float)
        rows += [(name, list(values.shape), at, values.ravel()[at:at + _CHUNK].tolist()) for at in range(0, max(1, values.size), _CHUNK)]
    spark.createDataFrame(rows, SAVED).write.mode("overwrite").parquet(path)


def load(spark: SparkSession, path: str, encoder: Encoder | None = None) -> Classifier:
    """The classifier saved at ``path``; ``encoder`` as it was for training."""
    parts: dict = {}
    for row in spark.read.schema(SAVED).parquet(path).orderBy("name", "start").toLocalIterator():
        parts.setdefault(row["name"], (row["shape"], []))[1].extend(row["values"])
    arrays = {name: np.array(values).reshape(shape) for name, (shape, values) in parts.items()}
    if ("w1" in arrays) != (encoder is not None):
        raise ValueError(f"the model at {path} was {'' if 'w1' in arrays else 'not '}trained on an encoder's features")
    if encoder:
        return Classifier(mdl.HeadWeights(**{name: values.astype(np.float32) for name, values in arrays.items()}), encoder)
    return Classifier(mdl.EvidenceModel(arrays["tokens"].astype(np.int64), arrays["weights"], float(arrays["bias"])))
