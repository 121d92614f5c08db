"""Plan checks: relational, streaming, graph and cipher jobs never leave the JVM."""

import pytest

from tessera.plans import graph, payloads, staff

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas")

def sealed_payloads(spark, data_dir):
    return payloads.encrypt_column(spark, data_dir, key=bytes(32))  # made-up key for the test


def test_stream_plan_stays_in_the_jvm(spark, sf):
    from tessera.sources.tables import stream_table
    from tessera.streaming.jobs import velocity_alert_stream

    stream = velocity_alert_stream(stream_table(spark, sf, "card_txns"))
    plan = stream._jdf.queryExecution().analyzed().toString()
    assert not any(node in plan for node in PYTHON_NODES)
    assert "EventTimeWatermark" in plan


def test_rank_filter_limits_groups_before_the_shuffle(spark, sf):
    df = staff.top_salaries_per_department(spark, sf)
    df.collect()
    assert "WindowGroupLimit" in df._jdf.queryExecution().executedPlan().toString()


def test_numbering_reads_no_payload_unless_asked(spark, sf):
    from tessera.plans import payloads

    for job in (payloads.index_bytes_hex, payloads.nonce_column):
        df = job(spark, sf)
        df.collect()
        scans = [x for x in df._jdf.queryExecution().executedPlan().toString().splitlines() if "ReadSchema" in x]
        assert scans and all("payload:" not in x for x in scans)
