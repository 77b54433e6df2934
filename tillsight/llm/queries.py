"""Queries that run each operator on a directory of corpus tables with its production settings."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm import quality
from tillsight.llm.decontamination import with_leaks
from tillsight.llm.documents import read_corpus
from tillsight.llm.language_id import learn_profiles, with_language
from tillsight.llm.line_dedup import dedup_lines
from tillsight.llm.packing import pack_documents
from tillsight.llm.pii import replace_pii
from tillsight.llm.simhash import near_duplicate_groups
from tillsight.llm.staging import staged
from tillsight.llm.suffix_dedup import remove_repeats
from tillsight.llm.tasks import configure_arrow_batch_size
from tillsight.llm.token_files import read_token_files, write_token_files
from tillsight.llm.tokenizing import get_vocabulary_path
from tillsight.llm.toxicity import train_toxicity, with_toxicity
from tillsight.session import new_scratch_path

log = logging.getLogger(__name__)

SECRET_CONFIG_KEY = "spark.tillsight.pii.secret"

_DEMO_SECRET = "for trials only"


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the benchmark items found in each document and the minimum edit distance.

    An item matches if its full text or a 13-word span occurs within an edit distance of 10%.
    """
    return with_leaks(
        _read_texts(spark, data_dir), read_corpus(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").alias("n_items"),
        F.col("leaks.item_id").alias("item_ids"),
        F.array_min("leaks.distance").alias("min_distance"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the minimum ``doc_id`` of its component (Hamming distance <= 3)."""
    hex_fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return near_duplicate_groups(_read_texts(spark, data_dir)).withColumn(
        "fingerprint", hex_fingerprint
    )


def pseudonymized_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text with its PII replaced by surrogates, plus the count and positions of the replacements.

    The key is read from ``spark.tillsight.pii.secret``. If it is unset, a public demo key is used, which
    gives reproducible output but lets anyone test guesses at the original values.
    """
    secret = spark.conf.get(SECRET_CONFIG_KEY, None)
    if not secret:
        log.warning(
            "%s is not set, so surrogates are drawn with a published key",
            SECRET_CONFIG_KEY,
        )
    pseudonymized_docs = replace_pii(
        _read_texts(spark, data_dir), (secret or _DEMO_SECRET).encode()
    )
    return pseudonymized_docs.select(
        "doc_id", "text", F.size("replacements").alias("n_replaced"), "replacements"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line, and count the removals per text."""
    return dedup_lines(_read_texts(spark, data_dir))


def identified_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and score, holding out a third of the corpus from training."""
    docs = read_corpus(spark, data_dir)
    is_held_out = _in_fold(1, of=3)
    predictions = with_language(
        docs.select("doc_id", "text"), learn_profiles(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each text is covered by previously seen 100-byte substrings, with a digest of the rest."""
    configure_arrow_batch_size(spark)
    docs_with_size = _read_texts(spark, data_dir).withColumn(
        "n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    )
    return remove_repeats(docs_with_size).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, holding out a quarter of the corpus from training."""
    docs = _read_texts(spark, data_dir)
    is_held_out = _in_fold(2, of=4)
    model = train_toxicity(
        docs, read_corpus(spark, data_dir, "labels").filter(~is_held_out)
    )
    return with_toxicity(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base counts, whether it passes the fixed and learned rules, and any rejecting rule."""
    statistics = staged(
        quality.with_statistics(_read_texts(spark, data_dir)).drop("text")
    )
    rules = quality.learn_quality_rules(
        statistics, read_corpus(spark, data_dir, "labels")
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return quality.with_quality_decision(statistics, rules).select(
        "doc_id", *count_columns, "base_failed", "kept", "rejected_by"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and token id checksum."""
    pieces = pack_documents(_read_texts(spark, data_dir), get_vocabulary_path())
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, and read back each document's start, length and checksum."""
    output_dir = new_scratch_path(spark, "tokens")
    write_token_files(_read_texts(spark, data_dir), output_dir, get_vocabulary_path())
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus(spark, data_dir).select("doc_id", "text")


def _in_fold(fold: int, of: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``of``, equals ``fold``. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
