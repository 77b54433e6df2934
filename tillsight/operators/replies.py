"""Parse raw language model replies into typed insight documents and derive campaign actions."""

import json
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tillsight.operators.joins import skew_safe_join
from tillsight.operators.metrics import GLOBAL_SCOPE, country_scope
from tillsight.operators.ranking import deduplicate_by_precedence
from tillsight.schemas import INSIGHT_DOCUMENT_SCHEMA, to_ddl
from tillsight.session import checkpoint

# Models often wrap JSON in a Markdown code fence.
OPENING_FENCE = "```json"
CLOSING_FENCE = "```"

_LONE_SURROGATE = re.compile(r"[\ud800-\udfff]")
# Limit the parsing batch size, as parsed replies use far more memory than their raw text.
_REPLIES_AT_ONCE = 256


def parse_replies(replies: DataFrame) -> DataFrame:
    """Replace ``reply`` with a ``parsed`` flag and the four document fields. Supports streaming DataFrames.

    A reply is valid if it is exactly one strict JSON object after stripping whitespace and code fences.
    Missing or wrongly typed values become null. Invalid replies are kept verbatim in
    ``executive_summary``. Parsing uses an Arrow UDF because ``from_json`` ignores trailing text
    and coerces numbers to strings.
    """
    document_type = StructType.fromDDL(
        to_ddl({"parsed": "boolean", **INSIGHT_DOCUMENT_SCHEMA})
    )
    arrow_type = to_arrow_type(document_type)

    @F.arrow_udf(document_type)
    def parse_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), _REPLIES_AT_ONCE):
                texts = batch.slice(start, _REPLIES_AT_ONCE).to_pylist()
                yield pa.array([_document(text) for text in texts], arrow_type)

    other_cols = [column for column in replies.columns if column != "reply"]
    return replies.withColumn("_document", parse_batches("reply")).select(
        *other_cols, "_document.*"
    )


def insight_documents(replies: DataFrame) -> DataFrame:
    """Deduplicate replies and parse each into an insight document."""
    return parse_replies(replies.distinct())


def get_latest_per_scope(replies: DataFrame) -> DataFrame:
    """Return the latest reply or document per scope by ``received_at``, breaking ties by highest ``reply_id``."""
    return deduplicate_by_precedence(replies, ["scope"], ["received_at", "reply_id"])


def explode_recommendations(documents: DataFrame) -> DataFrame:
    """Return one row per recommendation with a 1-based ``place``. Documents with none get one row with ``place`` 0."""
    exploded = documents.select(
        "*", F.posexplode_outer("top_recommendations").alias("index", "recommendation")
    )
    position = F.coalesce(F.col("index") + 1, F.lit(0)).alias("place")
    return exploded.select(
        "reply_id", position, "scope", "executive_summary", "recommendation"
    )


def campaign_actions(customers: DataFrame, documents: DataFrame) -> DataFrame:
    """Look up each labeled customer's action in the latest parsed country report, falling back to the global one.

    The join is skewed toward a few (country, label) keys, so the actions are broadcast if they
    are small enough, and the join is salted otherwise.
    """
    reports = get_latest_per_scope(
        documents.where("parsed").select(
            "scope", "received_at", "reply_id", "segment_insights"
        )
    )
    actions = checkpoint(
        reports.select(
            "scope",
            "reply_id",
            F.posexplode("segment_insights").alias("index", "entry"),
        )
        .where(F.col("entry.action").isNotNull())
        .groupBy("scope", F.col("entry.segment").alias("label"))
        .agg(
            F.min_by(F.struct("scope", "reply_id", "entry.action"), "index").alias(
                "advice"
            )
        )
    )
    global_actions = actions.where(F.col("scope") == GLOBAL_SCOPE).select(
        "label", F.col("advice").alias("general_advice")
    )
    labeled = customers.where(F.col("label").isNotNull()).select(
        "customer_id", "label", "country"
    )
    scoped = checkpoint(labeled.withColumn("scope", country_scope()))
    joined = skew_safe_join(scoped, actions, ["scope", "label"], ["customer_id"])
    joined = skew_safe_join(joined, global_actions, ["label"], ["customer_id"])
    return joined.withColumn("advice", F.coalesce("advice", "general_advice")).select(
        *labeled.columns, "advice.*"
    )


def _document(reply: str | None) -> dict:
    body = (reply or "").strip().removeprefix(OPENING_FENCE).removesuffix(CLOSING_FENCE)
    try:
        payload = json.loads(
            body.strip(), parse_int=float, parse_constant=_reject_json_constant
        )
    except (ValueError, RecursionError):
        payload = None
    if not isinstance(payload, dict):
        return {"parsed": False, "executive_summary": reply}
    return {
        "parsed": True,
        "executive_summary": _parse_string(payload.get("executive_summary")),
        "segment_insights": _parse_list(
            _parse_segment_insight, payload.get("segment_insights")
        ),
        "top_recommendations": _parse_list(
            _parse_string, payload.get("top_recommendations")
        ),
        "churn_alert": _parse_string(payload.get("churn_alert")),
    }


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _parse_string(value: object) -> str | None:
    # JSON escapes can produce lone surrogates, which cannot be encoded as UTF-8.
    return (
        _LONE_SURROGATE.sub("\N{REPLACEMENT CHARACTER}", value)
        if isinstance(value, str)
        else None
    )


def _parse_list(
    parse_element: Callable[[object], object], value: object
) -> list | None:
    return (
        [parse_element(element) for element in value]
        if isinstance(value, list)
        else None
    )


def _parse_segment_insight(value: object) -> dict | None:
    if not isinstance(value, dict):
        return None
    return {
        name: _parse_string(value.get(name))
        for name in ("segment", "insight", "action")
    }
