"""Jobs that build prompts, call the language model and write the narrative reports."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.defaults import CHURN_WINDOW_DAYS, HIGH_RISK_THRESHOLD
from tillsight.operators.features import with_churn
from tillsight.operators.metrics import metrics_payload
from tillsight.operators.prompts import (
    MAX_REPLY_TOKENS,
    LanguageModel,
    call_model,
    insight_prompts,
)
from tillsight.operators.replies import get_latest_per_scope, parse_replies
from tillsight.plans.outputs import (
    INSIGHT_DOCUMENTS,
    INSIGHT_METRICS,
    INSIGHT_PROMPTS,
    INSIGHT_REPLIES,
    UNFINISHED_REPLIES,
    write_report,
)
from tillsight.schemas import INSIGHT_DOCUMENT_SCHEMA, REPLY_SCHEMA
from tillsight.session import checkpoint, checkpoint_to_parquet, create_small_dataframe
from tillsight.sources.tables import (
    get_completion_time,
    read_table,
    write_json,
    write_table,
)

log = logging.getLogger(__name__)

_ATTEMPT_SCHEMA = {**REPLY_SCHEMA, "error": "string", "prompt_hash": "bigint"}


class ModelCallError(ConnectionError):
    """Raised when the language model call fails for one or more scopes."""


def write_prompts(
    customers: DataFrame,
    output: str,
    window_days: int = CHURN_WINDOW_DAYS,
    high_risk: float = HIGH_RISK_THRESHOLD,
) -> tuple[DataFrame, DataFrame]:
    """Overwrite and return the per-scope metrics and prompts, built with the same churn window and risk threshold."""
    metrics = write_table(
        metrics_payload(with_churn(customers, window_days), high_risk),
        f"{output}/{INSIGHT_METRICS}",
    )
    return metrics, write_table(
        insight_prompts(metrics, window_days, high_risk), f"{output}/{INSIGHT_PROMPTS}"
    )


def generate_narratives(
    prompts: DataFrame,
    model: LanguageModel,
    output: str,
    max_tokens: int = MAX_REPLY_TOKENS,
    concurrency: int = 8,
) -> DataFrame:
    """Send each scope's prompts to ``model``, then overwrite and return the raw replies table.

    If any call fails, the table is left unchanged and :class:`ModelCallError` is raised. Successful replies
    are saved separately, so the next run only retries scopes whose call failed or whose prompts changed.
    """
    spark = prompts.sparkSession
    attempts_path = f"{output}/{UNFINISHED_REPLIES}"
    requests = prompts.withColumn(
        "prompt_hash", F.xxhash64("system_prompt", "user_prompt", F.lit(max_tokens))
    )
    is_resuming = get_completion_time(spark, attempts_path) is not None
    previous_attempts = (
        read_table(spark, attempts_path, _ATTEMPT_SCHEMA)
        if is_resuming
        else create_small_dataframe(spark, [], _ATTEMPT_SCHEMA)
    )
    cached_replies = previous_attempts.filter(F.col("error").isNull()).join(
        requests, ["scope", "prompt_hash"], "left_semi"
    )
    new_replies = checkpoint_to_parquet(
        call_model(
            requests.join(cached_replies, "scope", "left_anti"),
            model,
            max_tokens,
            concurrency,
        )
    )
    replies = checkpoint(
        new_replies.join(requests.select("scope", "prompt_hash"), "scope").unionByName(
            cached_replies
        )
    )
    num_scopes, num_failed, sample_error = replies.agg(
        F.count("*"), F.count("error"), F.min("error")
    ).first()
    if num_failed:
        write_table(replies, attempts_path)
        raise ModelCallError(
            f"{num_failed} of {num_scopes} model calls failed, for example with {sample_error}; see {attempts_path}"
        )
    stored = write_table(
        replies.select(*REPLY_SCHEMA, "error"), f"{output}/{INSIGHT_REPLIES}"
    )
    if is_resuming:
        write_table(replies.limit(0), attempts_path)
    return stored


def build_insight_reports(
    customers: DataFrame,
    replies: DataFrame | LanguageModel,
    output: str,
    window_days: int = CHURN_WINDOW_DAYS,
    high_risk: float = HIGH_RISK_THRESHOLD,
) -> DataFrame:
    """Write each scope's metrics and prompts, and a JSON document built from its latest reply.

    ``replies`` is a table of raw replies or a model to call; if a call fails, existing documents are preserved.
    Return each scope's summary metrics with its document fields, which are null if the scope has no reply.
    """
    metrics, prompts = write_prompts(customers, output, window_days, high_risk)
    if not isinstance(replies, DataFrame):
        replies = generate_narratives(prompts, replies, output).drop("error")
    documents = checkpoint(
        parse_replies(
            get_latest_per_scope(replies).join(metrics.select("scope"), "scope")
        )
    )
    unparsed = write_report(
        documents.filter(~F.col("parsed")).select("scope", "reply_id"),
        output,
        "unparsed_replies",
    )
    if num_unparsed := unparsed.count():
        log.warning(
            "%d answers are not valid JSON and are kept as plain text", num_unparsed
        )
    write_json(
        documents.select("scope", *INSIGHT_DOCUMENT_SCHEMA),
        f"{output}/{INSIGHT_DOCUMENTS}",
    )
    return metrics.join(documents, "scope", "left").select(
        "scope",
        "overall.total_customers",
        "overall.churn_rate",
        "overall.total_revenue",
        "overall.high_churn_risk_customers",
        "reply_id",
        "parsed",
        "executive_summary",
        "top_recommendations",
        "churn_alert",
    )
