"""Model persistence, fallback models and evaluation metrics."""

from uuid import uuid4

from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from claimloom.functions.sql import literal
from claimloom.sources.store import Store


def build_constant_model(select_expr: str) -> PipelineModel:
    """Build a fallback model that adds constant columns, for when training data is insufficient."""
    return PipelineModel(
        [SQLTransformer(statement=f"SELECT *, {select_expr} FROM __THIS__")]
    )


def build_uniform_classifier() -> PipelineModel:
    """Build a fallback classifier that assigns equal probability to both classes."""
    assembler = VectorAssembler(inputCols=["_half", "_half"], outputCol="probability")
    return PipelineModel([*build_constant_model("0.5D AS _half").stages, assembler])


def save_model(store: Store, name: str, model: PipelineModel) -> None:
    """Save the model to a new directory and point table ``name`` to it, keeping older versions."""
    model_dir = f"{name}/model-{uuid4().hex}"
    model.save(f"{store.path}/{model_dir}")
    store[name].replace(store.spark.sql(f"SELECT {literal(model_dir)} AS folder"))


def load_model(store: Store, name: str) -> PipelineModel:
    """Load the latest model saved under ``name``."""
    return PipelineModel.load(f"{store.path}/{store[name].read().first()['folder']}")


def with_probability(model: PipelineModel, df: DataFrame, output_col: str) -> DataFrame:
    """Add the classifier's positive-class probability as ``output_col``."""
    scored = model.transform(df).withColumn(
        output_col, vector_to_array("probability")[1]
    )
    return scored.selectExpr(*df.columns, output_col)


def evaluate_classifier(
    scored: DataFrame, label_col: str, probability_col: str
) -> DataFrame:
    """Return one row of holdout metrics: count, observed and predicted rates, Brier score, AUC."""
    evaluator = BinaryClassificationEvaluator(
        labelCol=label_col, rawPredictionCol=probability_col
    )
    return scored.selectExpr(
        "count(*) AS held_out_rows",
        f"avg({label_col}) AS observed_rate",
        f"avg({probability_col}) AS predicted_rate",
        f"avg(pow({probability_col} - {label_col}, 2)) AS brier_score",
        f"double('{evaluator.evaluate(scored)}') AS area_under_roc",
    )
