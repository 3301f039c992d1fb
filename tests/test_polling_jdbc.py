"""Rule polling and JDBC appends against an in-process embedded Derby database."""

from __future__ import annotations

import datetime as dt

from millrace.sinks.jdbc import alarm_rows, append_jdbc
from millrace.sources.polling import SnapshotPoller, jdbc_query
from tests.streams_support import scratch

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


class Clock:
    def __init__(self):
        self.now = dt.datetime(2026, 3, 2, 6, 0, tzinfo=dt.timezone.utc)

    def __call__(self):
        return self.now


def test_polls_every_period_and_keeps_deleted_rules_in_history(spark):
    url = "jdbc:derby:memory:rules_poll;create=true"
    # Made-up rule rows for the test.
    rules = spark.createDataFrame([("D1|T", 50.0), ("D2|T", 60.0)], "point_id string, threshold double")
    append_jdbc(rules, url, "RULES", DERBY)
    clock = Clock()
    poller = SnapshotPoller(spark, jdbc_query(spark, url, 'SELECT * FROM RULES', DERBY), scratch("polls"),
                            period=dt.timedelta(minutes=5), clock=clock)
    assert poller.poll_if_due()
    assert not poller.poll_if_due()
    clock.now += dt.timedelta(minutes=5)
    spark.createDataFrame([("D3|T", 70.0)], "point_id string, threshold double").write.mode("overwrite") \
        .option("truncate", "true").jdbc(url, "RULES", properties=DERBY)
    assert poller.poll_if_due()
    history = {(r["poll_id"], r["point_id"]) for r in poller.history().collect()}
    assert history == {(1, "D1|T"), (1, "D2|T"), (2, "D3|T")}


def test_failed_poll_is_retried_next_period(spark):
    clock = Clock()
    calls = []

    def failing():
        calls.append(1)
        raise RuntimeError("database down")

    poller = SnapshotPoller(spark, failing, scratch("polls"), clock=clock)
    assert not poller.poll_if_due()
    assert not poller.poll_if_due()
    clock.now += dt.timedelta(minutes=5)
    assert not poller.poll_if_due()
    assert len(calls) == 2


def test_alarm_rows_append_over_jdbc(spark):
    url = "jdbc:derby:memory:alarms;create=true"
    # Made-up alarm text for the test.
    texts = spark.createDataFrame([('{"recordId":"r1"}',), ('{"recordId":"r2"}',)], "alarm_text string")
    append_jdbc(alarm_rows(texts), url, "ALARMS", DERBY, batch_size=1)
    back = spark.read.jdbc(url, "ALARMS", properties=DERBY).collect()
    assert sorted(r["alarm_text"] for r in back) == ['{"recordId":"r1"}', '{"recordId":"r2"}']
