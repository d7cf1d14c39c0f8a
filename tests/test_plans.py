"""Physical plans: pushdown, pruning, no Cartesian products, no Python in the hot path."""

import re

import pytest

from metaloom.plans import catalog, governance, planning, runs
from tests.oracle import sf_dir


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [catalog.extract_columns, catalog.extract_tables, catalog.extract_schemas,
        planning.page_entities, planning.app_page_tree, governance.stale_tables,
        governance.owner_governance_summary, governance.limit_per_owner,
        runs.finished_runs, runs.late_runs, runs.latest_table_updates]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_cartesian_product_or_python(spark, job):
    text = plan_text(job(spark, sf_dir("sf0.001")))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
                "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert bad not in text


def test_type_filter_and_pruning_reach_the_scan(spark):
    text = plan_text(governance.stale_tables(spark, sf_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(type_name), EqualTo(type_name,Table)" in text
    assert "owner_users" not in text and "announcement_message" not in text


def test_system_schema_filter_pushed_to_columns_scan(spark):
    text = plan_text(catalog.extract_columns(spark, sf_dir("sf0.001")))
    assert "Not(In(table_schema" in text
    assert "column_comment" not in text


def join_inputs(text):
    """For each input of the plan's sort-merge joins, whether it comes straight from a shuffle."""
    lines, found = text.splitlines(), []
    for i, line in enumerate(lines):
        depth = line.find("SortMergeJoin")
        for j in range(i + 1, len(lines) if depth >= 0 else 0):
            start = re.search(r"[A-Za-z*]", lines[j])
            if start is None or start.start() <= depth:
                break
            if start.start() == depth + 3:
                found.append(lines[j][depth + 3:].startswith("Sort [") and "Exchange hashpartitioning" in lines[j + 1])
    return found


@pytest.mark.parametrize("job", [catalog.suggest_descriptions, planning.model_lineage], ids=lambda j: j.__name__)
def test_joins_on_hot_keys_can_be_split(spark, job):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        inputs = join_inputs(plan_text(job(spark, sf_dir("sf0.001"))))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert inputs == [True, True]
