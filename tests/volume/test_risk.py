import pytest

from claimloom.networks.collusion import risk_propagation
from tests.builders import collect_sorted, success, visit, write_sources
from tests.volume.plans import count_shuffles_with_columns, recorded_shuffles


def test_seed_nodes_and_edges_share_one_screening_pass(spark, tmp_path):
    visits = [visit(n, doctor_id=7) for n in range(3)]
    source_dir = write_sources(
        tmp_path, consultation=visits, discharge=map(success, range(3))
    )
    with recorded_shuffles(spark) as shuffles:
        scores = dict(
            collect_sorted(
                risk_propagation(spark, source_dir, steps=1), "node_kind", "score"
            )
        )
    assert scores == pytest.approx({"doctor": 0.85, "patient": 0.15})
    assert count_shuffles_with_columns(shuffles, "consultation_id", "series") == 1
