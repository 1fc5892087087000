"""Physical plan tests for the dashboard's block group view."""

from blocklens.config import DEFAULT_MODEL, GRAIN
from blocklens.operators.dashboard import build_block_group_view
from blocklens.plans.layers import Layers
from blocklens.sources.scratch import materialize
from tests.support import executed_plan, collect_tuples


def test_block_group_view_shuffles_wide_rows_once(spark, golden):
    fact = materialize(Layers(spark, golden).fact)
    view = build_block_group_view(
        fact, fact.selectExpr(*GRAIN, "'test' AS data_split"), DEFAULT_MODEL
    )
    plan = executed_plan(view)
    assert plan.count("SortMergeJoin") == plan.count("LeftOuter") == 3
    # One shuffle for the wide rows, three for the detail tables, one to pair years per block group.
    assert plan.count("Exchange hashpartitioning") == 5
    assert collect_tuples(view.select(*GRAIN)) == collect_tuples(fact.select(*GRAIN))
