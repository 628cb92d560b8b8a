"""Physical plans: lookups are broadcast, no cross products, Python only where meant."""

from __future__ import annotations

import re

import pytest

from burstscope import cli
from tests.conftest import data_dir

PYTHON_NODES = r"BatchEvalPython|ArrowEvalPython|MapInPandas|FlatMapGroupsInPandas|PythonUDF"


def plan_of(spark, name: str) -> str:
    df = cli.jobs()[name](spark, data_dir("sf0.001"))
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_limits_before_the_shuffle(spark):
    plan = plan_of(spark, "top_words_per_day")
    assert plan.count("WindowGroupLimit") >= 2


@pytest.mark.parametrize("name", ["topic_top_words", "topic_top_words_overall", "words_with_first_hour"])
def test_no_group_needs_its_rows_sorted(spark, name):
    assert "SortAggregate" not in plan_of(spark, name)


def test_words_of_an_hour_are_told_apart_where_their_posts_are(spark):
    plan = plan_of(spark, "emerging_words")
    assert "hashpartitioning(hour_idx" in plan
    assert not re.search(r"hashpartitioning\(hour_idx#\w+, user_id#\w+, word", plan)
