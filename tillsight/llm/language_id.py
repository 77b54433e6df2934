"""Language identification by rank-order n-gram profiles (Cavnar and Trenkle, 1994).

A profile lists the top character 1-, 2- and 3-grams of lowercased words by descending frequency. Each
document is assigned the language whose profile has the smallest out-of-place distance to its own.
"""

import sys
import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.documents import unwrap_rows, sanitize_text, wrap_rows
from tillsight.llm.tasks import (
    batched_udf,
    to_code_points,
    broadcast_worker_singleton,
    split_batches_by_text_size,
)
from tillsight.operators.ranking import top_per_group

UNDETERMINED = "und"
LANGUAGE_PROFILE_SIZE = 1000
DOCUMENT_PROFILE_SIZE = 300
MAX_LANGUAGES = 250
MIN_SCORE = 0.25

_WORD_BOUNDARY = ord(" ")
_CODE_POINT_BITS = 21
_SLICE_BYTES = 2**20


@dataclass(frozen=True)
class LanguageProfiles:
    """Up to ``size`` n-grams per language, in rank order. Each n-gram's code points are packed into one integer."""

    grams: Mapping[str, Sequence[int]]
    size: int


def learn_profiles(
    docs: DataFrame, size: int = LANGUAGE_PROFILE_SIZE
) -> LanguageProfiles:
    """Build n-gram profiles from documents with a non-null ``lang``.

    Rows are not deduplicated, and frequency ties are broken by n-gram value. To bound the model size,
    raises ``ValueError`` if ``lang`` has more than ``MAX_LANGUAGES`` distinct values.
    """
    get_alphabet = broadcast_worker_singleton(docs.sparkSession, _build_alphabet)

    def count_partition_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_text_size(batches, _SLICE_BYTES):
            texts_by_language = defaultdict(list)
            for language, text in zip(
                batch["lang"].to_pylist(), batch["text"].to_pylist()
            ):
                texts_by_language[language].append(text)
            for language, texts in texts_by_language.items():
                ngrams, counts = _count_ngrams(" ".join(texts), get_alphabet())
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(language, len(ngrams)),
                        "gram": ngrams,
                        "n": counts,
                    }
                )

    labelled = docs.filter(F.col("lang").isNotNull()).select(
        F.col("lang").cast("string"), sanitize_text().alias("text")
    )
    partial_counts = labelled.mapInArrow(
        count_partition_ngrams, "lang string, gram bigint, n bigint"
    )
    total_counts = partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    top_ngrams = top_per_group(total_counts, ["lang"], [F.desc("n"), "gram"], size)
    ranked = top_ngrams.groupBy("lang").agg(
        F.sort_array(F.collect_list(F.struct("place", "gram")))["gram"]
    )
    profiles = ranked.orderBy("lang").limit(MAX_LANGUAGES + 1).collect()
    if len(profiles) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    return LanguageProfiles(dict(profiles), size)


def with_language(
    docs: DataFrame,
    profiles: LanguageProfiles,
    document_grams: int = DOCUMENT_PROFILE_SIZE,
) -> DataFrame:
    """Add ``lang_pred``, the predicted language of the full text, and its ``score``.

    The score ranges from 0 (no n-gram is in the language profile) to 1 (all n-gram ranks match).
    Ties go to the language that sorts first. Returns ``und`` with score 0 if the text is null or
    contains no letters, or if ``profiles`` has no languages.
    """
    predictions = _predict_languages(docs, profiles, document_grams)
    return unwrap_rows(
        predictions, {name: F.col("verdict")[name] for name in ("lang_pred", "score")}
    )


def filter_by_language(
    docs: DataFrame,
    profiles: LanguageProfiles,
    languages: Sequence[str] | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Keep rows predicted as one of ``languages`` (default: all profiled) with a score of at least ``min_score``."""
    allowed_languages = [
        name
        for name in (profiles.grams if languages is None else languages)
        if name != UNDETERMINED
    ]
    condition = F.col("verdict.lang_pred").isin(allowed_languages) & (
        F.col("verdict.score") >= min_score
    )
    return unwrap_rows(
        _predict_languages(docs, profiles, DOCUMENT_PROFILE_SIZE).filter(condition), {}
    )


class _NgramRankIndex:
    """Lookup table of n-gram ranks by language."""

    def __init__(self, profiles: Mapping[str, Sequence[int]], size: int):
        self.alphabet = _build_alphabet()
        self.languages = sorted(profiles)
        self.size = size
        # The last row is a sentinel for out-of-vocabulary n-grams.
        self.known = np.array(
            sorted({np.iinfo(np.int64).max}.union(*profiles.values()))
        )
        self.ranks = np.full(
            (len(self.known), len(profiles)), np.iinfo(np.int32).max, np.int32
        )
        for col_idx, language in enumerate(self.languages):
            self.ranks[np.searchsorted(self.known, profiles[language]), col_idx] = (
                np.arange(len(profiles[language]))
            )

    def nearest(self, text: str, document_grams: int) -> tuple[str, float]:
        if not (self.languages and any(map(str.isalpha, text))):
            return UNDETERMINED, 0.0
        ngrams, counts = _count_ngrams(text, self.alphabet)
        profile = ngrams[np.argsort(-counts, kind="stable")[:document_grams]]
        row_indices = np.searchsorted(self.known, profile)
        row_indices[self.known[row_indices] != profile] = -1
        rank_diffs = np.abs(self.ranks[row_indices] - np.arange(len(profile))[:, None])
        distances = np.minimum(rank_diffs, self.size).sum(axis=0)
        return self.languages[distances.argmin()], 1 - distances.min() / (
            len(profile) * self.size
        )


def _predict_languages(
    docs: DataFrame, profiles: LanguageProfiles, document_grams: int
) -> DataFrame:
    get_index = broadcast_worker_singleton(
        docs.sparkSession, _NgramRankIndex, dict(profiles.grams), profiles.size
    )
    predict_udf = batched_udf(
        lambda text: get_index().nearest(text, document_grams),
        "lang_pred string, score double",
    )
    return wrap_rows(docs).withColumn("verdict", predict_udf(sanitize_text("row.text")))


def _build_alphabet() -> np.ndarray:
    """Build a code point lookup that lowercases letters and combining marks and maps the rest to a word boundary."""
    characters = map(chr, range(sys.maxunicode + 1))
    codes = (
        (
            ord(char.lower()[0])
            if unicodedata.category(char)[0] in "LM"
            else _WORD_BOUNDARY
        )
        for char in characters
    )
    return np.fromiter(codes, np.int64)


def _count_ngrams(text: str, alphabet: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct n-grams and their counts. Word boundaries may only start or end an n-gram."""
    codes = alphabet[to_code_points(f" {text} ")]
    in_word = codes != _WORD_BOUNDARY
    bigrams = codes[:-1] << _CODE_POINT_BITS | codes[1:]
    trigrams = bigrams[:-1] << _CODE_POINT_BITS | codes[2:]
    ngrams = np.concatenate(
        [codes[in_word], bigrams[in_word[:-1] | in_word[1:]], trigrams[in_word[1:-1]]]
    )
    return np.unique(ngrams, return_counts=True)
