"""Predict the gender of an unseen forename using logistic regression on character n-grams."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onomast.functions.numbers import sum_where
from onomast.operators.dimensions import Dimensions
from onomast.session import materialize
from onomast.tables import Table
from onomast.warehouse import Warehouse

GENDER_PREDICTIONS = Table(
    "gender_predictions", "name string, label string, p_female double, predicted string"
)
GENDER_MODEL_REPORT = Table(
    "gender_model_report",
    "model_path string, held_out_names bigint, accuracy double, baseline_accuracy double",
)

# Names whose SHA-256 starts with one of these hex digits (3 in 16) are held out as the test set.
HELD_OUT_DIGITS = ("0", "1", "2")
SUFFIX_LENGTHS = (1, 2, 3, 4, 5)
PREFIX_LENGTHS = (2, 3)
NUM_FEATURES = 2**14


def build_labelled_names(facts: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Return each forename with its majority gender as `label` (F on a tie) and a `held_out` flag."""
    male_count, female_count = (
        sum_where(F.col("gender_code") == code, "count") for code in "MF"
    )
    names = (
        dimensions.label(facts)
        .groupBy("name")
        .agg(F.when(male_count > female_count, "M").otherwise("F").alias("label"))
    )
    return names.withColumn(
        "held_out", F.substring(F.sha2("name", 256), 1, 1).isin(*HELD_OUT_DIGITS)
    )


def with_features(names: DataFrame) -> DataFrame:
    """Add `features`: the prefixes, suffixes and character trigrams of `name`, hashed into a fixed-size vector."""
    lower_name = F.lower("name")
    suffixes = (
        F.concat(F.right(lower_name, F.lit(length)), F.lit(">"))
        for length in SUFFIX_LENGTHS
    )
    prefixes = (
        F.concat(F.lit("<"), F.left(lower_name, F.lit(length)))
        for length in PREFIX_LENGTHS
    )
    ngrams = F.concat(
        F.array(*suffixes, *prefixes),
        F.regexp_extract_all(lower_name, F.lit("(?=(...)).")),
    )
    hashing_tf = HashingTF(
        inputCol="pieces", outputCol="features", numFeatures=NUM_FEATURES, binary=True
    )
    return hashing_tf.transform(names.withColumn("pieces", ngrams))


def train(names: DataFrame) -> LogisticRegressionModel:
    """Fit a model to rows of `name` and `label`."""
    estimator = LogisticRegression(
        labelCol="is_female", regParam=0.0005, standardization=False, maxIter=25
    )
    return estimator.fit(
        with_features(names.selectExpr("name", "double(label = 'F') AS is_female"))
    )


def predict_gender(
    model: LogisticRegressionModel | None, names: DataFrame
) -> DataFrame:
    """Add `p_female` and the `predicted` gender code to `names`. Without a model, `p_female` is 0.5."""
    if model is None:
        scored = names.withColumn("p_female", F.lit(0.5))
    else:
        scored = model.transform(with_features(names)).withColumn(
            "p_female", vector_to_array(F.col("probability"))[1]
        )
    return scored.select(
        *names.columns, "p_female", F.expr("if(p_female >= 0.5, 'F', 'M') AS predicted")
    )


def accuracy(predictions: DataFrame, train_df: DataFrame) -> DataFrame:
    """Return one row comparing the accuracy of `predictions` with a baseline: the majority label per last character."""
    last_char = F.substring("name", -1, 1).alias("ending")
    baseline = train_df.groupBy(last_char).agg(
        F.expr("if(2 * count_if(label = 'M') > count(*), 'M', 'F') AS guess")
    )
    with_baseline = predictions.select("*", last_char).join(baseline, "ending", "left")
    return with_baseline.selectExpr(
        "count(*) AS held_out_names",
        "avg(double(predicted = label)) AS accuracy",
        "avg(double(coalesce(guess, 'F') = label)) AS baseline_accuracy",
    )


def train_and_evaluate(
    warehouse: Warehouse, facts: DataFrame, dimensions: Dimensions
) -> DataFrame:
    """Train and store a model, its predictions for the held-out names and its accuracy. Return the predictions."""
    names = materialize(build_labelled_names(facts, dimensions))
    train_df = names.where("NOT held_out")
    with warehouse.transaction() as txn:
        model = model_path = None
        if not train_df.isEmpty():
            model_path = txn.new_folder("gender_model")
            train(train_df).save(model_path)
            # Evaluate the saved model. Unlike the fitted one, it does not capture the SparkSession in task closures.
            model = LogisticRegressionModel.load(model_path)
        predictions = txn.replace(
            GENDER_PREDICTIONS, predict_gender(model, names.where("held_out"))
        )
        txn.replace(
            GENDER_MODEL_REPORT,
            accuracy(predictions, train_df).withColumn("model_path", F.lit(model_path)),
        )
    return predictions
