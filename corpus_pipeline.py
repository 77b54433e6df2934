"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. All but the last preserve the input schema
and handle nulls, duplicates and empty tables as described in :mod:`tillsight.llm`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm.decontamination import decontaminate
from tillsight.llm.documents import WORD_PATTERN, read_corpus, unwrap_rows
from tillsight.llm.language_id import filter_by_language, learn_profiles
from tillsight.llm.line_dedup import dedup_lines
from tillsight.llm.packing import pack_documents
from tillsight.llm.simhash import drop_near_duplicates
from tillsight.llm.staging import staged
from tillsight.llm.tasks import configure_arrow_batch_size
from tillsight.llm.tokenizing import get_vocabulary_path


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Learn language profiles from the ``lang`` labels and drop documents with no letters or no matching profile.

    Documents are classified by their text, whether or not ``lang`` is set. If none is labelled, all are dropped.
    """
    configure_arrow_batch_size(spark)
    return filter_by_language(docs, learn_profiles(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line, and drop documents left with no words as a result.

    ``n_chars`` is recomputed for modified text. Documents with no lines removed, including null and empty ones,
    pass through unchanged.
    """
    passthrough_struct = F.struct("*").withField("text", F.lit("")).alias("row")
    deduped_df = dedup_lines(docs.select("doc_id", "text", passthrough_struct))
    is_unchanged = F.col("n_lines_removed") == 0
    updated_columns = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        updated_columns["n_chars"] = F.when(
            is_unchanged, F.col("row.n_chars")
        ).otherwise(F.length("text"))
    return unwrap_rows(
        deduped_df.filter(is_unchanged | F.col("text").rlike(WORD_PATTERN)),
        updated_columns,
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the earliest document in each SimHash cluster (3-word shingles, linked by Hamming distance <= 3)."""
    configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing an item from the ``benchmark`` table in ``sf_dir``, or 13 consecutive words of one."""
    configure_arrow_batch_size(spark)
    return decontaminate(docs, read_corpus(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a 1,024-token sequence."""
    configure_arrow_batch_size(spark)
    return pack_documents(docs, get_vocabulary_path()).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("language_id", identify_languages),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir))
    return docs
