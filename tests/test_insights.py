"""All replies defined in this file are synthetic test data; no language model is called."""

import json
import re
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    assert_same_rows,
    at,
    collect_dicts,
    frame,
    collect_by_key,
    run_sql,
)
from tillsight.operators import replies
from tillsight.operators.metrics import metrics_payload, overall_metrics
from tillsight.plans.insights import (
    ModelCallError,
    build_insight_reports,
    write_prompts,
)
from tillsight.queries import insights as queries
from tillsight.queries.inputs_sql import CUSTOMERS_WITH_LABELS
from tillsight.queries.insights_sql import OVERALL_METRICS, SEGMENT_METRICS
from tillsight.schemas import (
    INSIGHT_DOCUMENT_SCHEMA,
    REPLY_SCHEMA,
    SCORED_CUSTOMER_SCHEMA,
)
from tillsight.sources.tables import write_json

DOCUMENT = {
    "executive_summary": "Atenção 📉",
    "segment_insights": [{"segment": "Leais", "insight": "i", "action": "a"}],
    "top_recommendations": ["r", "r"],
    "churn_alert": "c",
}
DOCUMENT_JSON = json.dumps(DOCUMENT)
NULL_DOCUMENT = dict.fromkeys(INSIGHT_DOCUMENT_SCHEMA)


def create_replies_df(spark, rows):
    return frame(
        spark,
        REPLY_SCHEMA,
        [(reply_id, scope, at(day), text) for reply_id, scope, day, text in rows],
    )


def parse_reply_texts(spark, texts) -> list[dict]:
    rows = [
        (reply_id, "all", "2024-01-01", text) for reply_id, text in enumerate(texts)
    ]
    documents = replies.insight_documents(create_replies_df(spark, rows * 2))
    return collect_dicts(
        documents.orderBy("reply_id").select("parsed", *INSIGHT_DOCUMENT_SCHEMA)
    )


def customers(spark, *rows: dict):
    defaults = {"recency": 1, "frequency": 1, "monetary": Decimal(1), "churn": 0}
    return frame(
        spark,
        SCORED_CUSTOMER_SCHEMA,
        [{"customer_id": str(n), **defaults, **row} for n, row in enumerate(rows)],
    )


def json_round_trip(value):
    return json.loads(json.dumps(value, default=float))


def test_code_fences_and_whitespace_around_json_object_are_accepted(spark):
    texts = [
        DOCUMENT_JSON,
        f"\n```json\n{DOCUMENT_JSON}\n```\n",
        f"```json{DOCUMENT_JSON}",
        f"\N{NO-BREAK SPACE}{DOCUMENT_JSON}```\N{EM SPACE}",
    ]
    assert parse_reply_texts(spark, texts) == [{"parsed": True, **DOCUMENT}] * len(
        texts
    )


def test_reply_falls_back_to_plain_text_unless_single_strict_json_object(spark):
    texts = [
        None,
        "",
        "  Olá ",
        f"```\n{DOCUMENT_JSON}\n```",
        f"```JSON{DOCUMENT_JSON}```",
        f"{DOCUMENT_JSON} Obrigado",
        DOCUMENT_JSON * 2,
        DOCUMENT_JSON[:-1],
    ]
    texts += [
        f"[{DOCUMENT_JSON}]",
        "{'a': 1}",
        '{"a": 1,}',
        '{"a": NaN}',
        '{"a": "x\ny"}',
        "null",
        '"text"',
        "[" * 100_000,
    ]
    assert parse_reply_texts(spark, texts) == [
        {**NULL_DOCUMENT, "parsed": False, "executive_summary": text} for text in texts
    ]


def test_values_with_wrong_type_become_null(spark):
    cases = {
        "{}": {},
        '{"executive_summary": 5, "Churn_Alert": "x", "top_recommendations": "one"}': {},
        '{"churn_alert": "first", "churn_alert": "last", "n": '
        + "9" * 5_000
        + "}": {"churn_alert": "last"},
        '{"churn_alert": "\\ud83d"}': {"churn_alert": "\N{REPLACEMENT CHARACTER}"},
        '{"top_recommendations": ["a", 1, null, ["b"], ""]}': {
            "top_recommendations": ["a", None, None, None, ""]
        },
        '{"segment_insights": ["x", {"segment": true, "action": "a"}]}': {
            "segment_insights": [
                None,
                {"segment": None, "insight": None, "action": "a"},
            ]
        },
    }
    assert parse_reply_texts(spark, cases) == [
        {**NULL_DOCUMENT, "parsed": True, **fields} for fields in cases.values()
    ]


def test_stored_reply_parsing_matches_duckdb(spark, data):
    expected = run_sql(
        data,
        r"""SELECT DISTINCT reply_id, scope, coalesce(try(json_type(body)) = 'OBJECT', false)
                   AND NOT regexp_matches(body, ',\s*[}\]]') AS parsed,
                   CASE WHEN NOT parsed THEN reply WHEN try(json_type(body, '$.executive_summary')) = 'VARCHAR'
                        THEN try(body ->> '$.executive_summary') END AS executive_summary
            FROM (SELECT *, regexp_replace(reply, '^[\s\pZ]*(```json)?|(```)?[\s\pZ]*$', '', 'g') AS body
                  FROM insight_replies)""",
    )
    assert_same_rows(
        collect_dicts(queries.parse_insights(spark, data).select(*expected[0])),
        expected,
    )


def test_documents_round_trip_through_json_archive(spark, data):
    archived = collect_by_key(queries.archive_insights(spark, data), "reply_id")
    assert archived == collect_by_key(queries.parse_insights(spark, data), "reply_id")


def test_each_reply_explodes_to_its_recommendations_or_one_null_row(spark, data):
    expected = [
        {name: document[name] for name in ("reply_id", "scope", "executive_summary")}
        | {"place": position, "recommendation": text}
        for document in collect_dicts(queries.parse_insights(spark, data))
        for position, text in list(
            enumerate(document["top_recommendations"] or [], start=1)
        )
        or [(0, None)]
    ]
    assert_same_rows(
        collect_dicts(queries.insight_recommendations(spark, data)), expected
    )


def test_payloads_and_prompts_contain_metrics_for_each_scope(spark, data):
    payloads = {
        row["scope"]: row for row in collect_dicts(queries.metrics_payload(spark, data))
    }
    assert [payloads["all"]["overall"]] == run_sql(data, OVERALL_METRICS)
    assert payloads["all"]["by_segment"] == run_sql(
        data, f"{SEGMENT_METRICS} ORDER BY label"
    )
    countries = run_sql(
        data,
        f"""SELECT 'country:' || country AS scope, count(*) AS n, sum(monetary) AS revenue, count(label) AS labeled
            FROM ({CUSTOMERS_WITH_LABELS}) WHERE country IS NOT NULL GROUP BY country""",
    )
    assert len(payloads) == len(countries) + 1
    for country in countries:
        overall, segments = (
            payloads[country["scope"]][section] for section in ("overall", "by_segment")
        )
        assert (overall["total_customers"], overall["total_revenue"]) == (
            country["n"],
            country["revenue"],
        )
        assert sum(segment["customers"] for segment in segments) == country["labeled"]

    prompts = collect_by_key(queries.insight_prompts(spark, data), "scope")
    (system_prompt,) = {prompt.system_prompt for prompt in prompts.values()}
    assert all(
        f'"{name}"' in system_prompt
        for name in [*INSIGHT_DOCUMENT_SCHEMA, "segment", "insight", "action"]
    )
    for scope, payload in payloads.items():
        sections = json_round_trip(
            {section: payload[section] for section in ("overall", "by_segment")}
        )
        assert json.loads(payload["payload_json"]) == sections
        blocks = re.findall(r"(?ms)^[{\[].*?[}\]](?=\n\n)", prompts[scope].user_prompt)
        assert [json.loads(block) for block in blocks] == list(sections.values())


def test_metrics_round_half_even_and_risk_threshold_is_exclusive(spark):
    rows = [
        {"monetary": Decimal("0.01"), "churn_probability": 0.7},
        {"monetary": Decimal("0.04")},
    ] * 7
    rows += [
        {"monetary": Decimal("0.01"), "churn_probability": 0.70003, "churn": 1},
        {"monetary": Decimal("0.04")},
    ]
    assert tuple(overall_metrics(customers(spark, *rows)).first()) == (
        16,
        0.062,
        Decimal("0.02"),
        Decimal("0.40"),
        1,
    )


def test_empty_customer_table_still_produces_payload(spark):
    (payload,) = metrics_payload(customers(spark)).collect()
    assert (payload.scope, tuple(payload.overall), payload.by_segment) == (
        "all",
        (0, None, None, 0, 0),
        [],
    )
    assert json.loads(payload.payload_json)["overall"]["churn_rate"] is None


def test_prompts_include_settings_used_for_metrics(spark, tmp_path):
    scored = customers(
        spark, {"recency": 40, "churn_probability": 0.3, "label": "Campeões"}
    )
    metrics, prompts = write_prompts(
        scored, str(tmp_path), window_days=30, high_risk=0.25
    )
    overall = metrics.first().overall
    assert (overall.churn_rate, overall.high_churn_risk_customers) == (1, 1)
    assert all(
        text in prompts.first().user_prompt
        for text in ("30 days", "above 0.25", "Campeões", "pounds")
    )


def test_latest_reply_is_written_even_if_not_json(spark, tmp_path):
    reply_rows = [
        (1, "all", "2024-01-02", "{}"),
        (2, "all", "2024-01-02", DOCUMENT_JSON),
        (2, "all", "2024-01-02", DOCUMENT_JSON),
        (9, "country:UK", "2024-01-01", DOCUMENT_JSON),
        (3, "country:UK", "2024-01-05", "Desculpe"),
        (4, "country:uk", "2024-01-09", DOCUMENT_JSON),
    ]
    scored = customers(spark, {"country": "UK"}, {"country": "FR"}, {})
    reports = collect_by_key(
        build_insight_reports(
            scored, create_replies_df(spark, reply_rows), str(tmp_path)
        ),
        "scope",
    )
    assert {
        scope: (row.total_customers, row.reply_id, row.parsed)
        for scope, row in reports.items()
    } == {
        "all": (3, 2, True),
        "country:UK": (1, 3, False),
        "country:FR": (1, None, None),
    }
    written_json = "".join(
        path.read_text("utf-8")
        for path in (tmp_path / "insight_documents").glob("*.json")
    )
    assert "Atenção" in written_json
    assert sorted(
        map(json.loads, written_json.splitlines()),
        key=lambda document: document["scope"],
    ) == [
        {"scope": "all", **DOCUMENT},
        {"scope": "country:UK", **NULL_DOCUMENT, "executive_summary": "Desculpe"},
    ]
    assert (
        spark.read.parquet(str(tmp_path / "reports" / "unparsed_replies"))
        .first()
        .reply_id
        == 3
    )


def test_model_failure_keeps_existing_documents_and_rerun_retries_only_failed_calls(
    spark, tmp_path
):
    call_log = tmp_path / "calls"
    output_dir = tmp_path / "out"
    scored = customers(spark, {"country": "UK"}, {"country": "FR"})

    def run_pipeline(run_label: str, failing_suffixes: tuple[str, ...] = ()) -> None:
        # Stub the model with synthetic replies.
        def fake_model(system_prompt: str, user_prompt: str, max_tokens: int) -> str:
            with call_log.open("a") as log_file:
                log_file.write(user_prompt.rpartition(" ")[2] + "\n")
            if user_prompt.endswith(failing_suffixes):
                raise TimeoutError("busy")
            return json.dumps({"executive_summary": f"{run_label} in {max_tokens}"})

        call_log.write_text("")
        build_insight_reports(scored, fake_model, str(output_dir))

    def read_summaries() -> list[str]:
        documents = spark.read.json(str(output_dir / "insight_documents"))
        return [row.executive_summary for row in documents.sort("scope").collect()]

    run_pipeline("first")
    assert sorted(call_log.read_text().split()) == ["all", "country:FR", "country:UK"]
    for failing_suffixes in [("all", "FR", "UK"), ("FR",)]:
        with pytest.raises(
            ModelCallError,
            match=f"{len(failing_suffixes)} of 3 model calls failed.*busy",
        ):
            run_pipeline("second", failing_suffixes)
        assert read_summaries() == ["first in 1500"] * 3
    run_pipeline("third")
    assert call_log.read_text() == "country:FR\n" and read_summaries() == [
        "second in 1500",
        "third in 1500",
        "second in 1500",
    ]
    run_pipeline("fourth")
    assert read_summaries() == ["fourth in 1500"] * 3


def test_actions_use_country_report_and_fall_back_to_overall_report(spark):
    def make_reply(*pairs) -> str:
        return json.dumps(
            {
                "segment_insights": [
                    {"segment": label, "action": action} for label, action in pairs
                ]
            }
        )

    reply_rows = [
        (1, "all", "2024-01-01", make_reply(("A", "general a"), ("B", "general b"))),
        (
            2,
            "country:UK",
            "2024-01-01",
            make_reply(("B", "outdated"), ("C", "outdated")),
        ),
        (
            3,
            "country:UK",
            "2024-01-02",
            make_reply(
                ("A", None), ("A", "local a"), ("A", "second"), ("b", "other case")
            ),
        ),
        (4, "country:UK", "2024-01-03", "not JSON"),
    ]
    rows = [
        {"label": label, "country": country}
        for label, country in zip([*"ABCA", None], ["UK"] * 3 + [None, "UK"])
    ]
    actions = replies.campaign_actions(
        customers(spark, *rows),
        replies.insight_documents(create_replies_df(spark, reply_rows)),
    )
    assert sorted(map(tuple, actions.collect())) == [
        ("0", "A", "UK", "country:UK", 3, "local a"),
        ("1", "B", "UK", "all", 1, "general b"),
        ("2", "C", "UK", None, None, None),
        ("3", "A", None, "all", 1, "general a"),
    ]


def test_large_reply_batch_is_parsed_in_chunks(spark, monkeypatch):
    original_arrow_udf, parsers = F.arrow_udf, []
    monkeypatch.setattr(
        F,
        "arrow_udf",
        lambda return_type: lambda parser: parsers.append(parser)
        or original_arrow_udf(parser, return_type),
    )
    replies.parse_replies(create_replies_df(spark, []))
    chunk_sizes = [
        len(chunk) for chunk in parsers[0](iter([pa.array([DOCUMENT_JSON] * 10_000)]))
    ]
    assert sum(chunk_sizes) == 10_000 and max(chunk_sizes) <= 500


def test_archived_documents_stay_aligned_with_reply_ids_across_chunks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(replies, "_REPLIES_AT_ONCE", 7)
    rows = [
        (reply_id, "all", "2024-01-01", json.dumps({"churn_alert": str(reply_id)}))
        for reply_id in range(100)
    ]
    archived = write_json(
        replies.parse_replies(create_replies_df(spark, rows)),
        str(tmp_path / "documents"),
    )
    assert sorted((row.reply_id, row.churn_alert) for row in archived.collect()) == [
        (n, str(n)) for n in range(100)
    ]
