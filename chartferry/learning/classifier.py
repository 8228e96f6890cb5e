"""Train a bag-of-tokens classifier and evaluate it on held-out rows."""

import logging
from collections.abc import Mapping

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartferry.run import Run
from chartferry.scratch import stage
from chartferry.sources import storage

log = logging.getLogger(__name__)

TRAIN, TEST, UNKNOWN = "train", "test", "unknown"
HOLDOUT_MODULUS = 5
SLOTS_PER_TOKEN = 64
MAX_WEIGHTS = 1 << 22
SMOOTHING = 0.1


def assign_split(key: Column, is_labelled: Column, unlabelled: str = UNKNOWN) -> Column:
    """Split labelled rows into train and test deterministically by key; others get ``unlabelled``."""
    return (
        F.when(~is_labelled, unlabelled)
        .when(key % HOLDOUT_MODULUS == 0, TEST)
        .otherwise(TRAIN)
    )


def to_feature_tokens(features: Mapping[str, Column]) -> Column:
    """Build an array of ``name=value`` tokens. A null value produces just the name."""
    return F.array(
        *(F.concat_ws("=", F.lit(name), value) for name, value in features.items())
    )


def train(examples: DataFrame) -> PipelineModel | None:
    """Fit naive Bayes on ``tokens`` and a string ``label``; return None if there are no examples.

    Feature hashing retains even rare tokens, and the model has one weight per label and hash
    bucket. Many buckets are allocated per token, capped at ``MAX_WEIGHTS`` weights in total.
    """
    tokens = examples.select("label", F.explode_outer("tokens").alias("token"))
    num_labels, vocab_size = tokens.agg(
        *map(F.approx_count_distinct, tokens.columns)
    ).first()
    if not num_labels:
        return None
    num_features = 1 << max(
        min(SLOTS_PER_TOKEN * vocab_size, MAX_WEIGHTS // num_labels).bit_length() - 1, 1
    )
    stages = [
        StringIndexer(
            inputCol="label", outputCol="class", stringOrderType="alphabetAsc"
        ),
        HashingTF(
            inputCol="tokens",
            outputCol="features",
            numFeatures=num_features,
            binary=True,
        ),
        # Smoothing also applies to empty buckets, so scale it by the ratio of tokens to buckets.
        NaiveBayes(
            labelCol="class",
            smoothing=SMOOTHING * min(1, (vocab_size + 1) / num_features),
        ),
    ]
    return Pipeline(stages=stages).fit(examples)


def predict(model: PipelineModel | None, df: DataFrame) -> DataFrame:
    """Add the ``predicted`` label and its ``confidence`` to a DataFrame with ``tokens``."""
    if model is None:
        return df.selectExpr("*", "string(NULL) AS predicted", "0D AS confidence")
    label_indexer, *scoring_stages = model.stages
    scored = PipelineModel(scoring_stages).transform(df)
    probabilities = scored.select(
        *df.columns, vector_to_array("probability").alias("chances")
    )
    confidence = F.array_max("chances")
    label_index = F.expr("int(array_position(chances, array_max(chances)))")
    predicted = F.element_at(F.lit(list(label_indexer.labelsArray[0])), label_index)
    return probabilities.withColumns(
        {"predicted": predicted, "confidence": confidence}
    ).drop("chances")


def save_model(run: Run, name: str, model: PipelineModel) -> None:
    """Save ``model`` as the next version of ``name`` in the run's ``models`` folder."""
    folder = f"{run.target.root}/models/{name}"
    path = f"{folder}/{len(storage.glob(run.spark, f'{folder}/*')) + 1:06d}"
    model.save(path)
    storage.write_text(run.spark, f"{path}/_SUCCESS", "")


def load_model(run: Run, name: str) -> PipelineModel:
    """Load the latest successfully saved version of the model ``name``."""
    markers = storage.glob(run.spark, f"{run.target.root}/models/{name}/*/_SUCCESS")
    if not markers:
        raise FileNotFoundError(
            f"No model {name} has been saved under {run.target.root}"
        )
    return PipelineModel.load(markers[-1].removesuffix("/_SUCCESS"))


def report_quality(run: Run, name: str, metrics: DataFrame) -> None:
    """Write a single row of test metrics to the ``<name>_quality`` report, and log it."""
    saved_metrics = run.target.report(f"{name}_quality").replace(metrics)
    log.info("Held-out results of %s: %s", name, saved_metrics.first().asDict())


def train_and_predict(run: Run, name: str, examples: DataFrame) -> DataFrame:
    """Train on the ``train`` split of ``examples`` and return predictions for the other splits.

    The model, the predictions and the test accuracy are all saved under ``name``.
    """
    examples = stage(examples)
    model = train(examples.filter(F.col("split") == TRAIN))
    if model is not None:
        save_model(run, name, model)
    predictions = predict(model, examples.filter(F.col("split") != TRAIN)).drop(
        "tokens"
    )
    suggestions = run.target.report(name).replace(predictions)
    test_predictions = suggestions.filter(F.col("split") == TEST)
    metrics = test_predictions.selectExpr(
        "count(*) AS test_rows", "avg(int(predicted <=> label)) AS accuracy"
    )
    report_quality(run, name, metrics)
    return suggestions
