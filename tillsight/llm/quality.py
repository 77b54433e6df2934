"""Quality filtering with two fixed rules and a learned decision list, using only native Spark expressions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.decision_list import Rule, first_matching_rule, learn_rules
from tillsight.llm.documents import (
    WORD_PATTERN,
    labels_by_document,
    let,
    unwrap_rows,
    wrap_rows,
)
from tillsight.llm.staging import staged

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW_WORDS = 8
SYMBOLS = "#*$%&|<>"

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_distinct_words",
    "n_lines",
    "n_non_letters",
    "n_capitals",
)
# Ratio name -> (numerator column, denominator column).
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "symbol_share": ("n_symbols", "word_chars"),
    "non_letter_share": ("n_non_letters", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
}
FEATURE_COLUMNS = ("n_words", *RATIOS)


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add ``COUNT_COLUMNS``, ``RATIOS`` and ``base_failed``, computed over each full text without a shuffle.

    Words are delimited by ASCII whitespace, and ``word_chars`` counts their code points. Lines are split on
    ``\\n`` and counted only if they contain a word; ``n_dup_lines`` counts duplicates of an earlier line.
    ``n_repeat_words`` counts the words covered by repeated 8-grams, including their first occurrence.
    The base rules reject a text with fewer than 20 words, or with over 30% of its words in repeated
    8-grams. A null or blank text gets 0 for every metric and is rejected.
    """
    text = F.coalesce("row.text", F.lit(""))
    words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    counts = let(
        words,
        lambda words: let(lines, lambda lines: _compute_counts(text, words, lines)),
    )
    # The generator blocks predicate pushdown, which would recompute the counts for each filter.
    counts_df = wrap_rows(docs).select("row", F.inline(F.array(counts)))
    ratios = {
        name: F.coalesce(F.try_divide(*operands), F.lit(0.0))
        for name, operands in RATIOS.items()
    }
    is_repetitive = (
        100 * counts_df.n_repeat_words > MAX_REPEAT_PERCENT * counts_df.n_words
    )
    base_failed = (counts_df.n_words < MIN_WORDS) | is_repetitive
    return unwrap_rows(
        counts_df,
        {
            **{name: F.col(name) for name in COUNT_COLUMNS},
            **ratios,
            "base_failed": base_failed,
        },
    )


def learn_quality_rules(statistics: DataFrame, labels: DataFrame) -> list[Rule]:
    """Learn rules that reject low-quality texts from all rows of :func:`with_statistics` that pass the base rules.

    A text is low quality if any row of ``labels`` gives its ``doc_id`` a ``quality`` of 0. Null ids and
    labels are ignored, and duplicate documents count once per occurrence.
    """
    passing_docs = statistics.filter(~F.col("base_failed")).select(
        "doc_id", *FEATURE_COLUMNS
    )
    examples = passing_docs.join(
        labels_by_document(labels, F.col("quality") == 0), "doc_id"
    ).drop("doc_id")
    return learn_rules(staged(examples), FEATURE_COLUMNS)


def with_quality_decision(statistics: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``rejected_by`` (``base``, the text of the first matching rule, or null) and the ``kept`` flag."""
    rejected_by = F.when(F.col("base_failed"), "base").otherwise(
        first_matching_rule(rules)
    )
    return statistics.withColumns(
        {"rejected_by": rejected_by, "kept": rejected_by.isNull()}
    )


def _compute_counts(text: Column, words: Column, lines: Column) -> Column:
    def count_matches(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": count_matches(f"[{SYMBOLS}]"),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": F.when(
            F.size(words) > REPEAT_WINDOW_WORDS,
            let(_build_word_windows(words), _count_repeated_words),
        ).otherwise(0),
        "n_distinct_words": F.size(F.array_distinct(words)),
        "n_lines": F.size(lines),
        "n_non_letters": count_matches(r"[^a-z\x20\x09-\x0D\p{L}\p{M}]"),
        "n_capitals": count_matches(r"\p{Lu}"),
    }
    return F.struct(
        *[counts[name].cast("bigint").alias(name) for name in COUNT_COLUMNS]
    )


def _build_word_windows(words: Column) -> Column:
    starts = F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW_WORDS)
    return F.transform(
        starts,
        lambda start: F.concat_ws(
            " ", *[words[start + offset] for offset in range(REPEAT_WINDOW_WORDS)]
        ),
    )


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by repeated windows. Sorting is skipped for texts without repeats."""

    def find_duplicate_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["window"].isin(
                F.get(sorted_entries, i - 1)["window"],
                F.get(sorted_entries, i + 1)["window"],
            )

        return F.sort_array(F.filter(sorted_entries, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW_WORDS)
            ),
        )
        return F.aggregate(new_word_counts, F.lit(0), lambda acc, count: acc + count)

    entries = F.transform(
        windows,
        lambda window, start: F.struct(window.alias("window"), start.alias("start")),
    )
    covered_count = let(
        let(F.sort_array(entries), find_duplicate_starts), count_covered_words
    )
    return F.when(
        F.size(F.array_distinct(windows)) < F.size(windows), covered_count
    ).otherwise(0)
