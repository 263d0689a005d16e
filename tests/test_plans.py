"""Physical plan shape: pruning, pushdown, group limits, join strategies."""

from clickweave.operators.common import broadcast_if_small
from clickweave.plans import access, messages


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_city_top_has_group_limit_and_no_nested_loop(spark, tables):
    plan = plan_of(access.daily_city_top_videos(spark, tables))
    assert "WindowGroupLimit" in plan
    assert "NestedLoop" not in plan and "CartesianProduct" not in plan
    assert "BroadcastHashJoin" in plan


def test_scans_read_only_needed_columns(spark, tables):
    plan = plan_of(messages.word_count(spark, tables))
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,words)]" in plan
    assert "ReadSchema: struct<value:binary,topic:string>" in plan


def test_no_python_in_hot_paths(spark, tables):
    for job in (access.daily_video_views, messages.daily_course_clicks, messages.rolling_word_totals,
                messages.people_latest_versions, messages.cells_scan):
        plan = plan_of(job(spark, tables))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "NestedLoop" not in plan and "CartesianProduct" not in plan


def test_collection_filter_reaches_the_store(spark, tables):
    plan = plan_of(messages.people_documents_by_name(spark, tables))
    assert "PushedFilters: [IsNotNull(name), EqualTo(name,Ardent Blade)]" in plan


def test_top_people_limit_runs_before_the_shuffle(spark, tables):
    plan = plan_of(messages.oldest_people_per_country(spark, tables))
    exchange = plan.index("Exchange hashpartitioning(country")
    assert plan.find("WindowGroupLimit", exchange) > exchange   # a partial limit below the shuffle


def test_parse_is_not_repeated_in_the_filter(spark, tables):
    plan = plan_of(access.daily_video_views(spark, tables))
    # Each access line is tokenized in one projection; the error filter reads its columns.
    assert plan.count("split(") <= 10
    assert "SPARK_PARTITION_ID()" in plan


def test_broadcast_sides_are_bounded_in_rows_and_bytes(spark):
    side = spark.createDataFrame([(1, "x" * 5000, ["y" * 5000]), (2, None, None)], "id long, name string, tags array<string>")

    def hinted(**limits):
        return "strategy=broadcast" in broadcast_if_small(side, **limits)._jdf.queryExecution().analyzed().toString()

    assert hinted() and hinted(max_rows=2, max_bytes=11_000)
    assert not hinted(max_rows=1) and not hinted(max_bytes=9_000)
    assert "strategy=broadcast" in broadcast_if_small(side.limit(0))._jdf.queryExecution().analyzed().toString()
