"""Physical plans of the main jobs: no Python UDFs, no Cartesian products."""

import pytest

from tracklink.plans import checks, core

JOBS = [
    core.open_items, core.match_candidates, core.tracking_assignments, core.unmatched_open_items,
    core.stale_open_items, checks.item_ledger, checks.zip_mismatch_parcels, checks.duplicate_parcels,
    checks.item_suffix_disagreements, checks.zip_normalized_rematch, checks.orphan_parcels,
    checks.shop_match_rates, checks.ack_latency_by_shop, checks.unknown_shop_statuses,
    checks.latest_process_status, checks.status_fields, checks.rejection_risk_scores,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_stays_in_the_jvm(spark, data_root, job):
    plan = job(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan
    # The one nested-loop join is the shop-name pattern match against the bounded shop table.
    for line in plan.splitlines():
        if "BroadcastNestedLoopJoin" in line:
            assert "LIKE" in line, line


def test_scan_prunes_columns_and_pushes_filters(spark, data_root):
    plan = core.open_items(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(active), EqualTo(active,1)" in plan
