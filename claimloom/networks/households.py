"""Graph analysis of patients linked by a shared account or insurance card."""

from pyspark.sql import DataFrame, SparkSession

from claimloom.operators.graphs import (
    connected_components,
    find_nearest_sources,
    build_star_edges,
)
from claimloom.plans.consultations import get_current_versions, with_member_code
from claimloom.plans.flags import IS_FLAGGED
from claimloom.plans.warehouse import Warehouse
from claimloom.scratch import eager_checkpoint
from claimloom.sources.catalog import SourceFolder


def patient_link_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign each profile to its connected component, such as a household or card-swapping ring."""
    consultations = get_current_versions(
        SourceFolder(spark, source_dir)["consultation"]
    )
    visits = with_member_code(consultations.filter("patient_profile_id IS NOT NULL"))
    columns = (
        "patient_profile_id AS node",
        "patient_user_id AS user_id",
        "member_code",
    )
    identifiers = eager_checkpoint(visits.selectExpr(*columns).distinct())
    components = connected_components(
        build_star_edges(_build_profile_links(identifiers))
    )
    return (
        identifiers.selectExpr("node")
        .distinct()
        .join(components, "node", "left")
        .selectExpr(
            "node AS patient_profile_id",
            "coalesce(component, node) AS cluster_id",
            "coalesce(size, 1) AS cluster_size",
        )
    )


def flagged_patient_distance(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the nearest flagged patient and hop count for each patient connected to one."""
    consultations = Warehouse.open(spark, source_dir, store_dir).screened_consultations(
        "profile_id", "user_id", "member_code"
    )
    identifiers = consultations.filter("profile_id IS NOT NULL").withColumnRenamed(
        "profile_id", "node"
    )
    distances = find_nearest_sources(
        _build_profile_links(identifiers), identifiers.filter(IS_FLAGGED)
    )
    return distances.selectExpr(
        "node AS profile_id", "hops", "nearest AS nearest_flagged"
    )


def _build_profile_links(identifiers: DataFrame) -> DataFrame:
    """Pair each profile with its accounts and cards. Prefixes keep their ids from colliding."""
    link_array = (
        "array('account:' || string(user_id), 'card:' || nullif(member_code, ''))"
    )
    return identifiers.selectExpr("node", f"explode({link_array}) AS link").filter(
        "link IS NOT NULL"
    )
