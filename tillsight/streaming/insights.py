"""Streaming job that maintains the latest well-formed report per scope for the dashboard."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillsight.operators.replies import parse_replies
from tillsight.sources.batch_store import StoredTable
from tillsight.streaming.dedup import deduplicate_within_arrow_batches
from tillsight.streaming.runner import create_store_writer

LATEST_INSIGHTS = StoredTable(
    "latest_insights",
    {
        "scope": "string",
        "replies": "bigint",
        "fallbacks": "bigint",
        "reply_id": "bigint",
        "received_at": "timestamp_ntz",
        "executive_summary": "string",
        "churn_alert": "string",
    },
    ("scope",),
)


def latest_insights(replies: DataFrame, output: str) -> list[DataStreamWriter]:
    """Maintain the distinct reply count, plain-text fallback count and latest parsed reply per scope."""
    report = F.when(
        F.col("parsed"),
        F.struct("received_at", "reply_id", "executive_summary", "churn_alert"),
    )
    scope_summaries = (
        parse_replies(
            deduplicate_within_arrow_batches(replies, ["reply_id"]).dropDuplicates(
                ["reply_id"]
            )
        )
        .groupBy("scope")
        .agg(
            F.count("*").alias("replies"),
            F.count_if(~F.col("parsed")).alias("fallbacks"),
            F.max(report).alias("newest"),
        )
        .select("scope", "replies", "fallbacks", "newest.*")
    )
    return [
        create_store_writer(
            scope_summaries,
            output,
            lambda updates, _, batch: batch.write(LATEST_INSIGHTS, updates),
            "update",
        )
    ]
