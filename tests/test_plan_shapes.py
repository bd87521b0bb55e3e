"""Physical plans keep the properties the jobs rely on at scale."""

import contextlib
import io

from eddyflow.plans import groups, sensors, topics


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_feed_filter_and_columns_reach_the_scan(spark, small):
    plan = plan_text(groups.group_member_explode_query(spark, small))
    assert "PushedFilters: [IsNotNull(feed), EqualTo(feed,feed-a)]" in plan
    assert "ReadSchema: struct<line_id:bigint,feed:string,line:string>" in plan


def test_unused_topic_columns_are_pruned(spark, small):
    plan = plan_text(topics.ingest_topic_events_query(spark, small))
    scan = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert scan and all("msg_key" not in line and "ts_type" not in line for line in scan)


def test_parsing_needs_no_shuffle(spark, small):
    plan = plan_text(sensors.ingest_readings_query(spark, small))
    assert "Exchange" not in plan
    assert "Generate" in plan


def test_running_values_read_chunks_and_not_the_feed(spark, small):
    plan = plan_text(sensors.sensor_running_avg_query(spark, small))
    # The parsed rows come from the checkpoint; chunk totals are combined
    # before their exchange, and only carried totals are broadcast.
    assert "Scan parquet" not in plan
    assert "Window" in plan and "partial_" in plan and "BroadcastHashJoin" in plan
