"""Predict labels from text and categorical tokens with MLlib's multinomial naive Bayes."""

import math
from collections.abc import Sequence
from itertools import islice

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tallyfold.functions.columns import evaluate_once
from tallyfold.workspace import replace_stage

_N_FEATURES = 1 << 14
_SMOOTHING = 0.01


def predict_labels(
    training_df: DataFrame,
    df: DataFrame,
    balanced: bool = False,
    labels_per_pass: int = 256,
) -> DataFrame:
    """Add the most likely ``prediction`` and its ``confidence``, or nulls without training data.

    Training is a single aggregation and prediction needs no shuffle. Features are hashed and each
    model covers at most ``labels_per_pass`` labels, so model size is bounded regardless of the
    data. Additional labels require more passes but give the same result, because each label's
    likelihood is computed independently.

    Args:
        training_df: Contains ``tokens`` (an array of strings) and ``label``. Read more than once.
        df: Rows to score. Only the ``tokens`` column is used.
        balanced: Use uniform class priors so that frequent labels do not dominate rare ones.
    """
    hashing_tf = HashingTF(
        inputCol="tokens", outputCol="_features", numFeatures=_N_FEATURES
    )
    label_counts = (
        training_df.groupBy("label").count().orderBy("label").toLocalIterator()
    )
    # ``_mass`` is the running softmax denominator, relative to the highest log score ``_best``.
    scored_df = df.withColumns(
        {
            "prediction": F.lit(None).cast("string"),
            "_best": F.lit(-math.inf),
            "_mass": F.lit(0.0),
        }
    )
    while batch := list(islice(label_counts, labels_per_pass)):
        feature_dfs = (
            hashing_tf.transform(tokens_df) for tokens_df in (training_df, scored_df)
        )
        updated_df = _score_labels(*feature_dfs, batch, balanced)
        scored_df = replace_stage(scored_df, updated_df.select(*scored_df.columns))
    confidence = F.try_divide(F.lit(1.0), "_mass")
    return scored_df.withColumn("confidence", confidence).drop("_best", "_mass")


def _score_labels(
    training_df: DataFrame, df: DataFrame, label_counts: Sequence[Row], balanced: bool
) -> DataFrame:
    label_names = F.lit([row.label for row in label_counts])
    indexed_df = training_df.withColumn(
        "_index", F.array_position(label_names, F.col("label")) - 1
    )
    model = NaiveBayes(
        featuresCol="_features",
        labelCol="_index",
        rawPredictionCol="_raw",
        predictionCol="",
        probabilityCol="",
        smoothing=_SMOOTHING,
    ).fit(indexed_df.filter("_index >= 0"))

    # The fitted priors only cover this batch of labels, so replace them with global priors.
    log_priors = [0.0 if balanced else math.log(row["count"]) for row in label_counts]
    prior_offsets = F.lit(
        [float(prior - batch_prior) for prior, batch_prior in zip(log_priors, model.pi)]
    )
    scores = F.zip_with(
        vector_to_array("_raw"),
        prior_offsets,
        lambda raw_score, offset: raw_score + offset,
    )
    running_max = F.col("_best")
    batch_max = F.array_max("_scores")
    sum_exp = F.aggregate(
        "_scores",
        F.col("_mass") * F.exp(running_max - F.col("_new_best")),
        lambda acc, score: acc + F.exp(score - F.col("_new_best")),
    )
    batch_prediction = F.get(
        label_names, F.array_position("_scores", batch_max).cast("int") - 1
    )
    return (
        model.transform(df)
        .withColumn("_scores", evaluate_once(scores))
        .withColumn("_new_best", F.greatest(running_max, batch_max))
        .withColumns(
            {
                "prediction": F.when(
                    batch_max > running_max, batch_prediction
                ).otherwise(F.col("prediction")),
                "_best": F.col("_new_best"),
                "_mass": sum_exp,
            }
        )
    )
