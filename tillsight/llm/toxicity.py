"""Toxicity classification with a linear model on naive Bayes-scaled character n-grams (Wang and Manning, 2012).

Each feature indicates whether a hashed n-gram of 3 to 7 characters occurs in the lowercased text,
scaled by its log-count ratio between toxic and clean texts. As a result, the logistic regression
regularizes uninformative n-grams more strongly than informative ones.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillsight.llm.documents import labels_by_document, sanitize_text
from tillsight.llm.staging import staged, staged_briefly
from tillsight.llm.tasks import (
    batched_udf,
    to_code_points,
    broadcast_worker_singleton,
    group_start_mask,
)

NGRAM_LENGTHS = range(3, 8)
HASH_BITS = 22
MAX_LABELS = 500_000
MAX_FEATURES = 5_000
MIN_EVIDENCE = 15.0
PENALTY = 4.0
THRESHOLD = 0.3

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class ToxicityModel:
    """Linear model whose log-odds are ``intercept`` plus the ``weights`` of the hashed ``grams`` found in a text."""

    grams: tuple[int, ...]
    weights: tuple[float, ...]
    intercept: float


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_labels: int = MAX_LABELS,
    max_features: int = MAX_FEATURES,
    min_evidence: float = MIN_EVIDENCE,
    penalty: float = PENALTY,
) -> ToxicityModel:
    """Train a classifier on the full text of documents whose ``doc_id`` has a ``toxic`` of 0 or 1 in ``labels``.

    At most ``max_labels`` labeled ids are sampled by hash. They are broadcast, so the corpus is scanned
    once and only the sampled texts are shuffled. The model selects up to ``max_features`` n-grams whose
    G statistic against the label is at least ``min_evidence`` (by default, a p-value of about 0.0001).

    Null ids and labels are ignored, a document with conflicting labels is treated as toxic, and examples
    are deduplicated by text and label. If no n-gram is selected, e.g. with only one class, the model
    scores every text as the fraction of toxic examples. With no examples, it scores every text as 0.
    """
    with staged_briefly(_build_training_examples(docs, labels, max_labels)) as examples:
        n_toxic, n_clean = examples.agg(
            F.count_if("label"), F.count_if(~F.col("label"))
        ).first()
        if not (n_toxic and n_clean):
            return ToxicityModel((), (), math.inf if n_toxic else -math.inf)
        grams, log_ratios = _log_count_ratios(
            examples, n_toxic, n_clean, max_features, min_evidence
        )
        if not len(grams):
            return ToxicityModel((), (), math.log(n_toxic / n_clean))
        train_df = staged(_vectorize_examples(examples, grams, log_ratios))

    estimator = LogisticRegression(
        regParam=penalty / (n_toxic + n_clean),
        standardization=False,
        maxIter=60,
        tol=1e-5,
    )
    lr_model = estimator.fit(train_df)
    weights = lr_model.coefficients.toArray() * log_ratios
    return ToxicityModel(
        tuple(grams.tolist()), tuple(weights.tolist()), lr_model.intercept
    )


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score``, the probability that the full text is toxic, and ``predicted``, 1 if ``score >= threshold``.

    Null or empty text has no n-grams, so its score depends only on the intercept.
    """
    get_index = broadcast_worker_singleton(
        docs.sparkSession, _build_feature_index, np.array(model.grams, np.int64)
    )
    weights = np.array(model.weights)
    weight_sum = batched_udf(
        lambda text: weights[_extract_feature_indices(text, get_index())].sum(),
        "double",
    )(sanitize_text())
    scored = docs.withColumn("score", 1 / (1 + F.exp(-weight_sum - model.intercept)))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def hash_ngrams(text: str) -> np.ndarray:
    """Return the hash of every character n-gram in the lowercased, space-padded text, including duplicates."""
    code_points = to_code_points(f" {text.lower()} ")
    rolling_hash = code_points * _HASH_MULTIPLIER
    hashes = []
    for length in range(2, NGRAM_LENGTHS.stop):
        rolling_hash = (
            rolling_hash[:-1] ^ rolling_hash[:-1] >> 15 ^ code_points[length - 1 :]
        ) * _HASH_MULTIPLIER
        if length in NGRAM_LENGTHS:
            hashes.append(rolling_hash)
    return np.concatenate(hashes) >> (32 - HASH_BITS)


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, max_labels: int
) -> DataFrame:
    """Return distinct ``label`` and ``text`` rows for a sample of the labeled documents.

    Without deduplication, every n-gram of a frequently repeated text would appear significant.
    """
    texts = docs.select("doc_id", sanitize_text().alias("text"))
    sample = (
        labels_by_document(labels, F.col("toxic") == 1)
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_labels)
    )
    return texts.join(F.broadcast(sample), "doc_id").select("label", "text").distinct()


def _log_count_ratios(
    examples: DataFrame,
    n_toxic: int,
    n_clean: int,
    max_features: int,
    min_evidence: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Select n-grams by G statistic and return their hashes and smoothed toxic-to-clean log-count ratios."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 2**HASH_BITS), np.int32)
        for batch in batches:
            for label, text in zip(batch["label"].to_pylist(), batch["text"]):
                np.add.at(
                    counts[int(label)],
                    _distinct(hash_ngrams(text.as_py())),
                    np.int32(1),
                )
        seen = np.flatnonzero(counts.any(axis=0))
        yield pa.record_batch(
            {
                "gram": seen.astype(np.int32),
                "clean": counts[0, seen],
                "toxic": counts[1, seen],
            }
        )

    # A task emits each hash once regardless of input size, so one partition per core minimizes the shuffle.
    texts = examples.coalesce(examples.sparkSession.sparkContext.defaultParallelism)
    partial_counts = texts.mapInArrow(count_ngrams, "gram int, clean int, toxic int")
    counts = staged(
        partial_counts.groupBy("gram").agg(
            F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
        )
    )
    toxic_total, clean_total = counts.agg(
        F.sum(counts.toxic + 1), F.sum(counts.clean + 1)
    ).first()
    log_ratio = F.log((counts.toxic + 1) / F.lit(toxic_total)) - F.log(
        (counts.clean + 1) / F.lit(clean_total)
    )
    g_statistic = 2 * (
        _log_likelihood(counts.toxic, counts.clean)
        + _log_likelihood(n_toxic - counts.toxic, n_clean - counts.clean)
        - _log_likelihood(F.lit(n_toxic), F.lit(n_clean))
    )
    stats = counts.select(
        "gram", log_ratio.alias("ratio"), g_statistic.alias("evidence")
    )
    selected = (
        stats.where(stats.evidence >= min_evidence)
        .orderBy(F.desc("evidence"), "gram")
        .limit(max_features)
        .toArrow()
    )
    return selected["gram"].to_numpy(), selected["ratio"].to_numpy()


def _vectorize_examples(
    examples: DataFrame, grams: np.ndarray, log_ratios: np.ndarray
) -> DataFrame:
    """Convert examples to MLlib ``label`` and ``features`` columns.

    ``features`` is a sparse vector holding the log-count ratio of each of ``grams`` present in the text.
    """
    get_index = broadcast_worker_singleton(
        examples.sparkSession, _build_feature_index, grams
    )
    schema = StructType().add("label", "double").add("features", VectorUDT())
    arrow_schema = to_arrow_schema(schema)

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indices = (
                _extract_feature_indices(text.as_py(), get_index())
                for text in batch["text"]
            )
            vectors = [
                {
                    "type": 0,
                    "size": len(log_ratios),
                    "indices": idx,
                    "values": log_ratios[idx],
                }
                for idx in indices
            ]
            yield pa.record_batch(
                [batch["label"].cast(pa.float64()), vectors], arrow_schema
            )

    return examples.mapInArrow(vectorize, schema)


def _log_likelihood(n_toxic: Column, n_clean: Column) -> Column:
    """Return the log-likelihood of the class counts under their empirical proportions."""
    return sum(
        F.when(n > 0, n * F.log(n / (n_toxic + n_clean))).otherwise(0.0)
        for n in (n_toxic, n_clean)
    )


def _build_feature_index(grams: np.ndarray) -> np.ndarray:
    """Build a lookup array mapping each hash to its index in ``grams``, or -1 if absent."""
    feature_index = np.full(2**HASH_BITS, -1, np.int32)
    feature_index[grams] = np.arange(len(grams))
    return feature_index


def _extract_feature_indices(text: str, feature_index: np.ndarray) -> np.ndarray:
    indices = feature_index.take(hash_ngrams(text))
    return _distinct(indices[indices >= 0])


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[group_start_mask(values)]
