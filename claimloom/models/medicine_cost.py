"""Regression model that predicts the medicine fee from diagnoses, as a benchmark for new claims."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession

from claimloom.functions.sql import literal
from claimloom.models.registry import build_constant_model, load_model, save_model
from claimloom.plans.warehouse import Warehouse
from claimloom.scratch import eager_checkpoint, checkpoint_and_count

MODEL_NAME = "medicine_cost_model"


def medicine_cost_model(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    train_before: date = date(2024, 4, 1),
) -> DataFrame:
    """Train on claims billed before ``train_before``; predict ``expected_price`` for later ones."""
    warehouse = Warehouse.open(spark, source_dir, store_dir)
    claims = eager_checkpoint(
        warehouse.latest_claims()
        .filter("rx_approved_price > 0")
        .selectExpr("consultation_id", "invoice_date", "rx_approved_price")
        .join(warehouse.diagnosis_sets(), "consultation_id")
    )
    is_train = f"invoice_date < {literal(train_before)}"
    save_model(warehouse.store, MODEL_NAME, train(claims.filter(is_train)))

    scored = with_expected_price(
        load_model(warehouse.store, MODEL_NAME), claims.filter(f"NOT {is_train}")
    )
    scored = scored.selectExpr("consultation_id", "rx_approved_price", "expected_price")
    warehouse.store[f"{MODEL_NAME}_quality"].replace(
        _quality(scored, claims.filter(is_train))
    )
    return scored


def train(claims: DataFrame) -> PipelineModel:
    """Fit a linear regression of log ``rx_approved_price`` on L1-normalised, hashed codes.

    Regularisation shrinks rare codes towards the intercept, which is also the prediction for unseen
    codes. If the training set is empty, every expected price is 1.
    """
    labelled = claims.selectExpr("codes", "ln(rx_approved_price) AS label")
    train_df, row_count = checkpoint_and_count(labelled)
    if row_count == 0:
        return build_constant_model("0D AS prediction")
    stages = [
        HashingTF(inputCol="codes", outputCol="present", numFeatures=2**15),
        Normalizer(inputCol="present", outputCol="features", p=1.0),
        LinearRegression(regParam=0.3 / row_count, standardization=False, maxIter=15),
    ]
    return Pipeline(stages=stages).fit(train_df)


def with_expected_price(model: PipelineModel, claims: DataFrame) -> DataFrame:
    """Add ``expected_price``, the medicine fee predicted from each claim's ``codes`` array."""
    return model.transform(claims).selectExpr(
        *claims.columns, "exp(prediction) AS expected_price"
    )


def _quality(scored: DataFrame, train_df: DataFrame) -> DataFrame:
    median = train_df.selectExpr("percentile_approx(rx_approved_price, 0.5)").scalar()
    return scored.withColumn("training_median", median).selectExpr(
        "count(*) AS held_out_rows",
        "avg(abs(ln(rx_approved_price) - ln(expected_price))) AS log_error",
        "avg(abs(ln(rx_approved_price) - ln(training_median))) AS log_error_of_median",
    )
