import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.helpers import frame, collect_by_key, get_executed_plan
from tests.llm.corpus import EDGE_CASE_DOCS, documents, prose, stored
from tillsight.llm.decision_list import (
    Condition,
    Rule,
    first_matching_rule,
    learn_rules,
)
from tillsight.llm.documents import WORD_PATTERN, read_corpus
from tillsight.llm.quality import with_statistics, with_quality_decision
from tillsight.llm.queries import quality_verdicts

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
EXAMPLE = {"x": "double", "y": "double", "z": "double", "label": "boolean"}


def reference_counts(text: str | None) -> tuple:
    word_re = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_re.findall(text or "")
    lines = [line for line in (text or "").split("\n") if word_re.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + i
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for i in range(8)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_counts_match_python_reference(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(["a ", "a ", "<é>\n", "a\t\n\n"], k=size))
        for size in range(0, 90, 2)
    ]
    phrase = " ".join(map(str, range(9)))
    texts += [
        "x " * 8,
        "x " * 9,
        f"{phrase} {prose(1, 42)} {phrase}",
        f"{phrase} {prose(1, 41)} {phrase}",
        "w " * 50_000,
    ]
    rows = with_statistics(
        documents(spark, [*enumerate(texts), *EDGE_CASE_DOCS])
    ).collect()
    assert len(rows) == len(texts) + len(EDGE_CASE_DOCS)
    assert [tuple(row[name] for name in BASE_COLUMNS) for row in rows] == [
        reference_counts(row.text) for row in rows
    ]


def test_recovers_ground_truth_rules_despite_label_noise(spark):
    rng = random.Random(1)

    def generate_examples(n_rows: int, noise_rate: float):
        points = [
            (rng.random(), rng.uniform(-5, 5), rng.random()) for _ in range(n_rows)
        ]
        rows = [
            (x, y, z, (x > 0.6 and y <= -1 or z <= 0.1) != (rng.random() < noise_rate))
            for x, y, z in points
        ]
        return frame(
            spark, EXAMPLE, [*rows, (None, 0.0, 0.0, True), (0.0, 0.0, 0.0, None)]
        )

    rules = learn_rules(generate_examples(3_000, 0.03), ["x", "y", "z"])
    top_rules = [
        {(condition.feature, condition.above) for condition in rule.conditions}
        for rule in rules[:2]
    ]
    assert top_rules in (
        [{("z", False)}, {("x", True), ("y", False)}],
        [{("x", True), ("y", False)}, {("z", False)}],
    )
    holdout_df = generate_examples(2_000, 0).dropna()
    assert (
        holdout_df.filter(
            first_matching_rule(rules).isNotNull() != F.col("label")
        ).count()
        <= 40
    )
    assert all(
        holdout_df.filter(F.expr(str(rule)) != rule.column()).isEmpty()
        for rule in rules
    )


@pytest.mark.parametrize("labels", [[], [True] * 9, [False] * 9])
def test_learns_no_rules_from_empty_or_single_class_input(spark, labels):
    train_df = frame(
        spark, EXAMPLE, [(float(i), 0.0, 0.0, label) for i, label in enumerate(labels)]
    )
    assert learn_rules(train_df, ["x"]) == []


def test_base_rules_take_precedence_over_first_matching_rule(spark):
    rules = [
        Rule((Condition("symbol_share", True, 0.1),)),
        Rule((Condition("capital_share", True, 0.5),)),
    ]
    texts = [
        prose(1, 30),
        prose(1, 30).upper(),
        prose(1, 30).upper().replace(" ", "## "),
        "# TOO SHORT",
        None,
    ]
    decisions_df = with_quality_decision(
        with_statistics(documents(spark, enumerate(texts))), rules
    ).orderBy("doc_id")
    assert [(row.kept, row.rejected_by) for row in decisions_df.collect()] == [
        (True, None),
        (False, "capital_share > 0.5"),
        (False, "symbol_share > 0.1"),
        (False, "base"),
        (False, "base"),
    ]


def test_filtering_splits_each_text_once_without_python_udfs_or_shuffles(
    spark, tiny_data
):
    plan = get_executed_plan(
        with_quality_decision(
            with_statistics(read_corpus(spark, tiny_data)), []
        ).filter("kept")
    )
    assert plan.count(f"{WORD_PATTERN}, 0)") == 1 and not re.search(
        "Python|Arrow|Exchange", plan
    )


def test_quality_decisions_agree_with_stored_labels(spark, data):
    rows_by_id = collect_by_key(quality_verdicts(spark, data), "doc_id")
    assert all(
        tuple(rows_by_id[doc["doc_id"]][name] for name in BASE_COLUMNS)
        == reference_counts(doc["text"])
        for doc in stored(data)
    )
    assert not any(row.kept and row.base_failed for row in rows_by_id.values())
    labelled_rows = [
        (rows_by_id[label["doc_id"]], label["quality"])
        for label in stored(data, "labels")
    ]
    confusion = Counter(
        (quality, row.kept) for row, quality in labelled_rows if not row.base_failed
    )
    assert (
        confusion[0, False] >= 9 * confusion[0, True]
        and confusion[1, True] >= 50 * confusion[1, False]
    )
