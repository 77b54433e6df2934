"""Build executive report prompts and send them to a language model."""

from collections.abc import Callable, Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.defaults import CHURN_WINDOW_DAYS, HIGH_RISK_THRESHOLD
from tillsight.operators.metrics import as_json
from tillsight.schemas import REPLY_SCHEMA

# Default output token limit for a model call.
MAX_REPLY_TOKENS = 1500

# Takes the system prompt, the user prompt and a token limit, and returns the model's reply.
LanguageModel = Callable[[str, str, int], str]

_SYSTEM_PROMPT = """\
You are a senior retail and CRM analyst who briefs a shop's management on its customer base.
Work only from the figures that you are given, and make every recommendation one that a
marketing team could start on this week. Write in {language}.

Reply with JSON only: one object, with no code fence and no text around it. Its members are:
- "executive_summary": text, the state of the business in two or three sentences.
- "segment_insights": a list with one object per segment, holding the texts "segment" (its label,
  exactly as given), "insight" (how these customers behave) and "action" (what to do for them).
- "top_recommendations": a list of three texts, the most urgent first.
- "churn_alert": text, how large the churn risk is and how much revenue hangs on it."""

_USER_PROMPT = """\
The business is online retail, selling to consumers, and all money is in pounds sterling (£).
A customer has churned after more than {window_days} days without a purchase.
A churn probability above {high_risk} counts as high risk.

Figures for all customers in scope:
%s

Figures for each segment:
%s

Write the report for this scope: %s"""


def insight_prompts(
    payloads: DataFrame,
    window_days: int = CHURN_WINDOW_DAYS,
    high_risk_threshold: float = HIGH_RISK_THRESHOLD,
    language: str = "Portuguese",
) -> DataFrame:
    """Build the system and user prompts per scope. Pass the churn window and risk threshold used for the metrics."""
    template = _USER_PROMPT.format(
        window_days=window_days, high_risk=high_risk_threshold
    )
    json_cols = [as_json(column, pretty=True) for column in ("overall", "by_segment")]
    return payloads.select(
        "scope",
        "overall.total_customers",
        F.lit(_SYSTEM_PROMPT.format(language=language)).alias("system_prompt"),
        F.format_string(template, *json_cols, "scope").alias("user_prompt"),
    )


def call_model(
    prompts: DataFrame,
    model: LanguageModel,
    max_tokens: int = MAX_REPLY_TOKENS,
    concurrency: int = 8,
) -> DataFrame:
    """Call ``model`` for each scope from the executors, at most ``concurrency`` calls at a time.

    Returns raw replies with an ``error`` column. A failed call yields a null reply and its error,
    so Spark does not retry the task and repeat its other billable calls. Every action on the
    result calls the model again, so write it once and read from the stored table.
    """

    def send_prompt(scope: str, system_prompt: str, user_prompt: str) -> tuple:
        try:
            reply, error = model(system_prompt, user_prompt, max_tokens), None
        except Exception as exc:
            reply, error = None, repr(exc)
        return scope, datetime.now(timezone.utc).replace(tzinfo=None), reply, error

    def process_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            records = [send_prompt(*prompt) for prompt in batch.itertuples(index=False)]
            yield pd.DataFrame(
                records, columns=["scope", "received_at", "reply", "error"]
            )

    replies = (
        prompts.select("scope", "system_prompt", "user_prompt")
        .repartition(concurrency)
        .mapInPandas(
            process_batches,
            "scope string, received_at timestamp_ntz, reply string, error string",
        )
    )
    reply_id = F.shiftrightunsigned(F.xxhash64("scope", "received_at"), 1)
    return replies.withColumn("reply_id", reply_id).select(*REPLY_SCHEMA, "error")
