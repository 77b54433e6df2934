"""Tests for streaming restarts, late data and state. Full-table results are compared with SQL elsewhere."""

import json
from collections import defaultdict
from datetime import date
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from tests.helpers import (
    assert_same_rows,
    at,
    collect_dicts,
    frame,
    collect_by_key,
    make_line,
)
from tillsight.operators.replies import insight_documents
from tillsight.queries.updates import stream_latest_insights
from tillsight.schemas import (
    CUSTOMER_SCORE_SCHEMA,
    LANDED_LINE_SCHEMA,
    PREDICTION_SCHEMA,
    REPLY_SCHEMA,
)
from tillsight.sources import batch_store
from tillsight.sources.batch_store import BatchStore
from tillsight.sources.tables import read_input
from tillsight.streaming import alerts, customers, insights, lines, runner
from tillsight.streaming.dedup import deduplicate_within_arrow_batches


class StreamHarness:
    """Writes input files for a streaming job and restarts it from its checkpoint on each run."""

    def __init__(self, spark, base_dir, job, schema=LANDED_LINE_SCHEMA):
        self.spark = spark
        self.job = job
        self.schema = schema
        self.inbox = str(base_dir / "inbox")
        self.output = str(base_dir / "output")
        self.store = BatchStore(spark, self.output)

    def land(self, *rows):
        frame(self.spark, self.schema, rows).write.mode("append").parquet(self.inbox)
        return self

    def run(self, files_per_batch=None, state_partitions=None):
        stream = runner.read_stream(
            self.spark, self.inbox, self.schema, files_per_batch
        )
        return runner.run(
            self.spark, self.job(stream, self.output), state_partitions=state_partitions
        )


def test_each_line_is_written_once_to_clean_table_or_quarantine(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, lines.clean_lines)
    harness.land(make_line(), make_line(), make_line(None, quantity=0)).land(
        make_line(when=None), make_line(invoice="C1"), make_line(price=None)
    )
    harness.run(files_per_batch=1)
    harness.run()
    assert lines.read_clean_lines(spark, harness.output).count() == 3
    quarantine_df = spark.read.parquet(f"{harness.output}/{lines.QUARANTINED_LINES}")
    assert sorted(row.fault for row in quarantine_df.collect()) == [
        "bad_price",
        "cancelled",
        "no_customer",
    ]


@pytest.mark.parametrize("batch_was_recorded", [False, True])
def test_crash_before_or_after_commit_preserves_exactly_once_semantics(
    spark, tmp_path, monkeypatch, batch_was_recorded
):
    harness = StreamHarness(spark, tmp_path, customers.running_totals)
    harness.land(make_line(), make_line("idle", "2023-01-01")).run()
    create_marker = batch_store.create_marker

    def failing_create_marker(*args):
        if batch_was_recorded:
            create_marker(*args)
        raise ConnectionError

    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(batch_store, "create_marker", failing_create_marker)
        harness.land(make_line(), make_line(invoice="101", when=None)).run()
    harness.land(make_line(invoice="101"), make_line(invoice=None)).run()
    rfm = collect_by_key(customers.read_running_rfm(harness.store), "customer_id")
    assert (rfm["1"].frequency, rfm["1"].monetary, rfm["idle"].churn) == (2, 5, 1)


def test_late_line_merges_two_activity_spells(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, customers.activity_spells)
    harness.land(
        make_line(when="2024-01-01"),
        make_line(when="2024-04-01"),
        make_line("other", "2024-01-02"),
    ).run()
    assert sorted(
        (row.customer_id, row.churned)
        for row in customers.read_activity_spells(harness.store).collect()
    ) == [
        ("1", False),
        ("1", True),
        ("other", True),
    ]
    harness.land(make_line(when="2024-01-01 00:00:01")).run()
    spells = collect_by_key(
        customers.read_activity_spells(harness.store), "customer_id"
    )
    assert spells["1"][1:] == (at("2024-01-01"), at("2024-04-01"), 3, 3, False)
    assert spells["other"].n_lines == 1


def test_daily_revenue_includes_on_time_lines_from_delayed_files(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, lines.daily_revenue)
    load_deadline = "2024-01-08 23:59"
    harness.land(
        make_line("1", "2024-01-01", loaded="2024-01-01"),
        make_line("1", "2030-01-01", loaded="2024-01-01"),
    ).run()
    harness.land(
        make_line("1", "2024-01-08", loaded=load_deadline),
        make_line("undated", None, loaded=load_deadline),
    ).run()
    harness.land(
        *[
            make_line(customer_id, "2024-01-01 23:59", loaded=load_deadline)
            for customer_id in "12"
        ]
    ).run()
    harness.land(
        make_line("late", "2024-01-01 23:58", loaded=load_deadline),
        make_line("1", "2024-03-01", loaded="2024-03-01"),
    )
    harness.run()

    revenue_by_day = collect_by_key(harness.store.read(lines.DAILY_REVENUE), "sale_day")
    assert len(revenue_by_day) == 4 and revenue_by_day[date(2024, 1, 1)][2:] == (
        3,
        3,
        2,
    )
    assert set(
        collect_by_key(
            spark.read.parquet(f"{harness.output}/{lines.LATE_LINES}"), "customer_id"
        )
    ) == {"late", "undated"}

    harness.land(
        *[
            make_line(customer_id, "2024-01-01 12:00", loaded="2024-01-02")
            for customer_id in "13"
        ]
    ).run()
    assert collect_by_key(harness.store.read(lines.DAILY_REVENUE), "sale_day")[
        date(2024, 1, 1)
    ][2:] == (5, 5, 3)


def test_state_store_uses_rocksdb_with_requested_partition_count(spark, tmp_path):
    (query,) = (
        StreamHarness(spark, tmp_path, customers.running_totals)
        .land(make_line())
        .run(state_partitions=3)
    )
    operators = query.lastProgress.stateOperators
    assert {
        (state.numShufflePartitions, "rocksdbPutCount" in state.customMetrics)
        for state in operators
    } == {(3, 1)}
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_alerts_track_previous_probability_across_batches_and_restarts(spark, tmp_path):
    def make_prediction(prediction_id, probability):
        return prediction_id, 1, "7", at("2024-01-01"), probability, None

    job = partial(
        alerts.risk_alerts,
        scores=frame(
            spark, CUSTOMER_SCORE_SCHEMA, [{"customer_id": "7", "segment": 3}]
        ),
    )
    harness = StreamHarness(spark, tmp_path, job, PREDICTION_SCHEMA)
    harness.land(make_prediction(2, None), make_prediction(1, 0.8)).run()
    harness.land(make_prediction(4, 0.7), make_prediction(3, 0.9)).run()
    harness.land(make_prediction(5, 0.71)).run()
    harness.run()
    alerts_df = harness.store.read(alerts.RISK_ALERTS).select(
        "prediction_id", "previous_probability", "segment"
    )
    assert sorted(map(tuple, alerts_df.collect())) == [(1, None, 3), (5, 0.7, 3)]


def test_late_unparsed_and_redelivered_replies_do_not_replace_the_report(
    spark, tmp_path
):
    # The replies are synthetic test data.
    current_reply = (
        5,
        "all",
        at("2024-01-05"),
        json.dumps({"executive_summary": "current"}),
    )
    harness = StreamHarness(spark, tmp_path, insights.latest_insights, REPLY_SCHEMA)
    harness.land(
        current_reply, current_reply, (1, "country:UK", at("2024-01-01"), None)
    ).run()
    harness.land(
        current_reply,
        (9, "all", at("2024-01-04"), "{}"),
        (7, "all", at("2024-01-09"), "prose"),
    ).run()
    assert set(map(tuple, harness.store.read(insights.LATEST_INSIGHTS).collect())) == {
        ("all", 3, 1, 5, at("2024-01-05"), "current", None),
        ("country:UK", 1, 1, None, None, None, None),
    }


def test_streaming_insights_match_batch_results(spark, data):
    by_scope = defaultdict(list)
    for document in collect_dicts(
        insight_documents(read_input(spark, data, "insight_replies"))
    ):
        by_scope[document["scope"]].append(document)
    expected = []
    for scope, documents in by_scope.items():
        parsed = [document for document in documents if document["parsed"]]
        latest = max(
            parsed,
            key=lambda document: (document["received_at"], document["reply_id"]),
            default={},
        )
        counts = {
            "scope": scope,
            "replies": len(documents),
            "fallbacks": len(documents) - len(parsed),
        }
        expected.append(
            {name: latest.get(name) for name in insights.LATEST_INSIGHTS.schema}
            | counts
        )
    assert_same_rows(collect_dicts(stream_latest_insights(spark, data)), expected)


def test_arrow_batch_deduplication_compares_only_key_columns(spark):
    df = spark.range(5_000, numPartitions=1).selectExpr(
        "nullif(id % 2500, 0) AS key", "string(id) AS text"
    )
    assert sorted(
        int(row.text) for row in deduplicate_within_arrow_batches(df, ["key"]).collect()
    ) == list(range(2_500))
