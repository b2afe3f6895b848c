"""Physical-plan checks: no Cartesian products, no Python evaluation, filters in the scan."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from kiln.operators import graph as G
from kiln.plans import stations as S


@pytest.fixture(autouse=True)
def _uncached(spark):
    # Other tests cache the station graph on purpose; these check scans of the files.
    spark.catalog.clearCache()


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def _graph(spark, root):
    return S.station_graph(spark, root)


@pytest.mark.parametrize(
    "build",
    [
        lambda spark, root: G.top_routes(_graph(spark, root)),
        lambda spark, root: G.degree_ratio(_graph(spark, root)),
        lambda spark, root: G.triangle_count(_graph(spark, root)),
        lambda spark, root: G.directed_cycles3(_graph(spark, root)),
        lambda spark, root: G.pagerank_edge_weights(_graph(spark, root)),
    ],
)
def test_no_cartesian_product_or_python(spark, root_small, build):
    plan = _plan(build(spark, root_small))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "EvalPython" not in plan


def test_hub_filter_reaches_the_scan(spark, root_small):
    at_hub = (F.col("src") == F.lit(S.HUB)) | (F.col("dst") == F.lit(S.HUB))
    plan = _plan(G.top_routes(_graph(spark, root_small), where=at_hub))
    assert "PushedFilters: [Or(EqualTo(start_station" in plan
    assert "ReadSchema: struct<start_station:string,end_station:string>" in plan
    assert "TakeOrderedAndProject" in plan


def test_counts_aggregate_before_the_shuffle(spark, root_small):
    plan = _plan(G.degrees(_graph(spark, root_small)))
    # Tree lines read "Node (n)"; the detail sections repeat them as "(n) Node".
    assert plan.count("HashAggregate (") == 2 and plan.count("Exchange (") == 1
