"""K-means segmentation of patients by service usage."""

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession

from claimloom.functions.money import sum_amount
from claimloom.functions.sql import exprs
from claimloom.models.registry import build_constant_model, load_model, save_model
from claimloom.plans.consultations import COMPLETED
from claimloom.plans.warehouse import CLAIMS_TABLE, Warehouse
from claimloom.scratch import eager_checkpoint, checkpoint_and_count

MODEL_NAME = "patient_segment_model"

_FEATURE_COLUMNS = ("consultations", "doctors", "prescribed", "claim_amount")
# Patients are binned into grid cells of this width, in standard deviations, before clustering.
_CELL_WIDTH = 0.05


def patient_segments(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    segments: int = 5,
) -> DataFrame:
    """Return each patient's usage metrics over completed consultations, and their ``segment``.

    The saved model includes the scaler and centroids, so it can be applied to new patients as is.
    """
    warehouse = Warehouse.open(spark, source_dir, store_dir)
    agg_exprs = (
        "count(*) AS consultations",
        "count(DISTINCT doctor_id) AS doctors",
        "count_if(rx_flag = 1) AS prescribed",
        f"{sum_amount('claim_amount_new')} AS claim_amount",
    )
    completed = warehouse.table(CLAIMS_TABLE).filter(
        f"profile_id IS NOT NULL AND {COMPLETED}"
    )
    patients = eager_checkpoint(completed.groupBy("profile_id").agg(*exprs(*agg_exprs)))
    save_model(warehouse.store, MODEL_NAME, train(patients, segments))
    segmented = load_model(warehouse.store, MODEL_NAME).transform(patients)
    return segmented.selectExpr(*patients.columns, "segment")


def train(patients: DataFrame, segments: int, num_runs: int = 3) -> PipelineModel:
    """Fit k-means on the log-transformed, standardised features.

    A single run can converge to a poor local optimum, so the lowest-cost model of ``num_runs`` is
    kept. The runs iterate over weighted grid cells, whose count barely grows with more patients.
    """
    scaler = _build_scaler(patients)
    scaled_cols = [f"scaled_{name}" for name in _FEATURE_COLUMNS]
    assembler = VectorAssembler(inputCols=scaled_cols, outputCol="features")
    cells = (
        scaler.transform(patients)
        .groupBy(*exprs(*(f"floor({name} / {_CELL_WIDTH})" for name in scaled_cols)))
        .agg(
            *exprs(
                "count(*) AS patients",
                *(f"avg({name}) AS {name}" for name in scaled_cols),
            )
        )
    )
    cells, cell_count = checkpoint_and_count(
        assembler.transform(cells).sort(*scaled_cols)
    )
    if cell_count < 2:
        return build_constant_model("0 AS segment")
    kmeans = KMeans(
        k=min(segments, cell_count),
        weightCol="patients",
        predictionCol="segment",
        maxIter=50,
        tol=0.01,
    )
    models = (kmeans.fit(cells, {kmeans.seed: seed}) for seed in range(num_runs))
    return PipelineModel(
        [scaler, assembler, min(models, key=lambda m: m.summary.trainingCost)]
    )


def _build_scaler(patients: DataFrame) -> SQLTransformer:
    log_exprs = {name: f"log1p(greatest({name}, 0))" for name in _FEATURE_COLUMNS}
    stats = patients.selectExpr(
        *(
            f"struct(avg({expr}), stddev_pop({expr})) AS {name}"
            for name, expr in log_exprs.items()
        )
    ).first()
    scaled_exprs = []
    for name, expr in log_exprs.items():
        mean, stddev = (stat or 0.0 for stat in stats[name])
        scale = 1 / stddev if stddev > 1e-12 else 0.0
        scaled_exprs.append(f"({expr} - {mean}D) * {scale}D AS scaled_{name}")
    return SQLTransformer(
        statement=f"SELECT *, {', '.join(scaled_exprs)} FROM __THIS__"
    )
