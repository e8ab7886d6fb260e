from aurochs.operators import graph as ops
from aurochs.plans import graph as plans
from tests.compare import assert_same_rows, duck_rows


def test_rank_steps_small_graph(spark):
    trips = spark.createDataFrame([(1, 2, 3), (1, 3, 1), (2, 3, 2), (3, 1, 4), (None, 1, 5)],
                                  "pickup_community_area long, dropoff_community_area long, trips long")
    steps = {(r.node, r.step): r.score for r in ops.traffic_rank_steps(trips).collect()}
    assert [round(steps[(n, 0)], 6) for n in (1, 2, 3)] == [0.1, 0.1, 0.1]
    assert [round(steps[(n, 1)], 6) for n in (1, 2, 3)] == [0.1, 0.075, 0.125]
    assert [round(steps[(n, 2)], 6) for n in (1, 2, 3)] == [0.125, 0.075, 0.1]
    # No dangling nodes here, so the mass is kept at every step.
    for k in range(7):
        assert abs(sum(v for (n, s), v in steps.items() if s == k) - 0.3) < 1e-12


def test_against_sql(spark, sf001):
    cases = [
        (plans.area_transition_weights, plans.AREA_TRANSITION_WEIGHTS_SQL),
        (plans.area_traffic_rank_steps, plans.AREA_TRAFFIC_RANK_STEPS_SQL),
        (plans.area_traffic_rank, plans.AREA_TRAFFIC_RANK_SQL),
        (plans.area_flow_matrix, plans.AREA_FLOW_MATRIX_SQL),
        (plans.area_rank_vs_hardship, plans.AREA_RANK_VS_HARDSHIP_SQL),
        (plans.area_index_variation, plans.AREA_INDEX_VARIATION_SQL),
        (plans.trip_total_observed, plans.TRIP_TOTAL_OBSERVED_SQL),
    ]
    for job, sql in cases:
        try:
            assert_same_rows(job(spark, sf001).collect(), duck_rows(sql, sf001))
        except AssertionError as e:
            raise AssertionError(f"{job.__name__}: {e}") from e
