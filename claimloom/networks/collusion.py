"""Detection of possible collusion in the doctor-patient graph."""

from pyspark.sql import DataFrame, SparkSession

from claimloom.functions.sql import exprs
from claimloom.operators.graphs import find_k_core, personalized_pagerank
from claimloom.operators.joins import skew_join
from claimloom.plans.consultations import get_prescribing_visits
from claimloom.plans.flags import IS_FLAGGED
from claimloom.plans.warehouse import Warehouse
from claimloom.scratch import eager_checkpoint, checkpoint_and_count
from claimloom.sources.catalog import SourceFolder


def risk_propagation(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    damping: float = 0.85,
    steps: int = 10,
) -> DataFrame:
    """Score patients and doctors for review with personalized PageRank seeded by flagged patients.

    Edges are consultations. The scores sum to 1, or are all 0 if no patient is flagged.
    """
    consultations = Warehouse.open(spark, source_dir, store_dir).screened_consultations(
        "profile_id", "doctor_id"
    )
    # Patient and doctor ids can collide, so prefix each node id with its type.
    visits = consultations.selectExpr(
        "'p' || profile_id AS a",
        "'d' || string(doctor_id) AS b",
        f"{IS_FLAGGED} AS flagged",
    ).dropna()
    edges = eager_checkpoint(
        visits.groupBy("a", "b").agg(*exprs("max(flagged) AS flagged"))
    )
    seeds, seed_count = checkpoint_and_count(
        edges.filter("flagged").selectExpr("a").distinct()
    )
    seed_scores = seeds.selectExpr("a AS node", f"1D / {max(seed_count, 1)} AS score")
    return personalized_pagerank(
        edges.drop("flagged"), seed_scores, damping, steps
    ).selectExpr(
        "IF(startswith(node, 'p'), 'patient', 'doctor') AS node_kind",
        "bigint(substr(node, 2)) AS node_id",
        "score",
    )


def doctor_patient_core(
    spark: SparkSession,
    source_dir: str,
    min_consultations: int = 2,
    min_patient_ties: int = 2,
    min_doctor_ties: int = 3,
) -> DataFrame:
    """Return the k-core of the graph of patients and doctors linked by repeated prescriptions.

    Patients and doctors below their minimum degree are removed iteratively until the rest meet it.
    """
    sources = SourceFolder(spark, source_dir)
    edges = (
        get_prescribing_visits(sources["consultation"], sources["prescription"])
        .groupBy("patient_profile_id", "doctor_id")
        .agg(*exprs("count(*) AS consultations"))
        .filter(f"consultations >= {min_consultations}")
    )
    core = find_k_core(
        edges, {"patient_profile_id": min_patient_ties, "doctor_id": min_doctor_ties}
    )
    patient_degrees = core.groupBy("patient_profile_id").agg(
        *exprs("count(*) AS patient_ties")
    )
    doctor_degrees = core.groupBy("doctor_id").agg(*exprs("count(*) AS doctor_ties"))
    joined = skew_join(
        skew_join(core, patient_degrees, ["patient_profile_id"]),
        doctor_degrees,
        ["doctor_id"],
    )
    return joined.selectExpr(*edges.columns, "patient_ties", "doctor_ties")
