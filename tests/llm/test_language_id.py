import re
import zlib
from collections import Counter

import pytest

from tests.helpers import collect_by_key
from tests.llm.corpus import EDGE_CASE_DOCS, SYLLABLES, documents, prose, stored, table
from tillsight.llm.language_id import (
    LanguageProfiles,
    filter_by_language,
    learn_profiles,
    with_language,
)
from tillsight.llm.queries import identified_languages

SAMPLES = [
    (prose(seed, 80, language).title() + ", 12!", language)
    for language in SYLLABLES
    for seed in range(4)
]


def reference_profile(text: str, size: int) -> list[str]:
    words = [f" {word} " for word in re.findall(r"[^\W\d_]+", text.lower())]
    ngram_counts = Counter(
        word[i : i + n]
        for word in words
        for n in (1, 2, 3)
        for i in range(len(word) - n + 1)
    )
    del ngram_counts[" "]
    return sorted(
        ngram_counts, key=lambda ngram: (-ngram_counts[ngram], len(ngram), ngram)
    )[:size]


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [
        {"text": text, "lang": language}
        for text, language in [*SAMPLES, ("unlabelled", None), (None, "mute")]
    ]
    return learn_profiles(table(spark, "documents", rows).repartition(3), size=120)


def test_scores_match_reference_out_of_place_distance(spark, profiles):
    text_by_lang = {
        lang: " ".join(text for text, label in SAMPLES if label == lang)
        for lang in sorted(SYLLABLES)
    }
    profile_by_lang = {
        lang: reference_profile(text, 120) for lang, text in text_by_lang.items()
    }
    texts = [
        prose(9, n_words, language) for language in SYLLABLES for n_words in (2, 400)
    ] + ["Qq", "la skjavik ка"]
    for row in with_language(
        documents(spark, enumerate(texts)), profiles, document_grams=50
    ).collect():
        doc_profile = reference_profile(row.text, 50)
        distances = {
            lang: sum(
                abs(ngrams.index(ngram) - rank) if ngram in ngrams else 120
                for rank, ngram in enumerate(doc_profile)
            )
            for lang, ngrams in profile_by_lang.items()
        }
        assert row.lang_pred == min(distances, key=distances.get)
        assert row.score == pytest.approx(
            1 - min(distances.values()) / (120 * len(doc_profile))
        )


def test_uses_full_text_and_marks_text_without_letters_undetermined(spark, profiles):
    rows = [
        *EDGE_CASE_DOCS,
        (1, "12 ... ́"),
        (2, prose(1, 2_000, "north") + " " + prose(1, 20_000, "south")),
    ]
    predictions = with_language(documents(spark, rows), profiles).collect()
    assert len(predictions) == len(rows) and all(
        0 <= row.score <= 1 for row in predictions
    )
    undetermined = {
        row.doc_id: row.score for row in predictions if row.lang_pred == "und"
    }
    assert undetermined == dict.fromkeys([1, 9001, 9002, 9003, None], 0)
    assert {
        row.doc_id: row.lang_pred for row in predictions if row.doc_id in (2, 2**40)
    } == {2: "south", 2**40: "north"}


def test_filtering_rejects_unknown_scripts_and_unwanted_languages(spark, profiles):
    docs = documents(
        spark,
        enumerate([prose(7, 90, "north"), prose(7, 90, "east"), "東京は晴れ", None]),
    )
    assert sorted(
        row.doc_id for row in filter_by_language(docs, profiles).collect()
    ) == [0, 1]
    assert [
        row.doc_id for row in filter_by_language(docs, profiles, ["east"]).collect()
    ] == [1]
    assert {
        row.lang_pred for row in with_language(docs, LanguageProfiles({}, 10)).collect()
    } == {"und"}


def test_classifies_held_out_documents_accurately(spark, data):
    rows_by_id = collect_by_key(identified_languages(spark, data), "doc_id")
    held_out = [
        doc for doc in stored(data) if zlib.crc32(str(doc["doc_id"]).encode()) % 3 == 1
    ]
    assert {doc_id for doc_id, row in rows_by_id.items() if row.held_out} == {
        doc["doc_id"] for doc in held_out
    }
    assert sum(
        rows_by_id[doc["doc_id"]].lang_pred == doc["lang"] for doc in held_out
    ) >= 0.98 * len(held_out)
