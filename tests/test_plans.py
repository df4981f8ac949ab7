"""Physical plan checks: no cartesian products or nested-loop joins, no row-at-a-time Python,
and no single-partition funnels except over bounded inputs."""
import inspect
import os

import pytest

from routefold.plans import catalog, routing, traffic

# jobs whose plans may gather a bounded input into one partition: the per-partition offsets
# of a global numbering, top-k reports whose input is limited before numbering, and global
# counts that merge one partial count per task
SINGLE_PARTITION_OK = {"merge_change_logs", "top_endpoints", "top_locations", "container_feed_quality"}
PYTHON_OK = {"quota_flags"}


def _jobs():
    for mod in (routing, catalog, traffic):
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__ or name.startswith(("_", "run_")):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"] and all(
                    p.default is not inspect.Parameter.empty for p in inspect.signature(fn).parameters.values()
                    if p.name not in ("spark", "data_dir")):
                yield name, fn


JOBS = sorted(_jobs(), key=lambda x: x[0])


@pytest.mark.parametrize("name,fn", JOBS, ids=[n for n, _ in JOBS])
def test_plan_shape(spark, data_root, name, fn):
    df = fn(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan
    if name not in PYTHON_OK:
        assert "ArrowEvalPython" not in plan and "MapInPandas" not in plan and "FlatMapGroupsInPandas" not in plan
    if name not in SINGLE_PARTITION_OK:
        assert "SinglePartition" not in plan, name
