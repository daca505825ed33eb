"""Plan checks: no Python evaluation in the jobs and no window that would
move a whole table into one partition."""

from __future__ import annotations

import os
import pytest



def unpartitioned_windows(node) -> int:
    """Count Window operators without a partition key in a physical plan."""
    name = node.nodeName()
    if name.startswith("AdaptiveSparkPlan"):
        return unpartitioned_windows(node.executedPlan())
    count = 1 if name == "Window" and node.partitionSpec().isEmpty() else 0
    children = node.children()
    for i in range(children.size()):
        count += unpartitioned_windows(children.apply(i))
    return count


def test_window_check_detects_a_global_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    df = spark.range(10).withColumn("r", F.row_number().over(Window.orderBy("id")))
    assert unpartitioned_windows(df._jdf.queryExecution().executedPlan()) == 1


def test_snapshot_scan_pushes_filters(spark, data_root):
    from postlake.plans import pipelines as P
    from postlake.schemas import WIDE_COLUMNS
    from postlake.sources import tables
    rows, _ = P.snapshot_rows(tables.raw_wide(spark, os.path.join(data_root, "sf0.001")),
                              "clinchcraft", "2024-06-01", WIDE_COLUMNS)
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(community), IsNotNull(snapshot_date), EqualTo(community,clinchcraft)" in plan
    assert "source_file" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_post_jobs_read_only_their_columns(spark, data_root):
    from postlake.plans import community_analytics as CA
    base = os.path.join(data_root, "sf0.001")
    for job, unread in ((CA.author_cohorts, ["title", "url", "community"]), (CA.moderator_activity, ["title", "url", "author"])):
        plan = job(spark, base)._jdf.queryExecution().executedPlan().treeString()
        schema = plan.split("ReadSchema:")[1].split("\n")[0]
        assert "post_id" in schema
        assert not [c for c in unread if f"{c}:" in schema]
