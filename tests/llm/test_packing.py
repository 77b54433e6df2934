import math
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    documents,
    sort_rows,
    prose,
    read_stored_texts,
)
from tillsight.llm.packing import (
    MIN_ROW_BYTES,
    PackingConfig,
    assemble_sequences,
    pack_best_fit,
    pack_documents,
)
from tillsight.llm.queries import packed_pieces
from tillsight.llm.tokenizing import END_ID, Encoder, get_vocabulary_path

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    " ",
    " ",
    ".",
    ",",
    "!",
    "'s",
    "'",
    "the",
    "É",
    "ß",
    "7",
    "東",
    "😀",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    tokenizer = Tokenizer.from_file(get_vocabulary_path(request.param))
    return Encoder(tokenizer.to_str(), END_ID), tokenizer


def reference_chunks(
    doc_id: int | None, ids: list[int], chunk_size: int
) -> list[tuple]:
    ends = list(range(len(ids), 0, -chunk_size))[::-1]
    return [
        (
            doc_id,
            chunk_index,
            start,
            end - start,
            np.array(ids[start:end], "<u4").tobytes(),
        )
        for chunk_index, (start, end) in enumerate(zip([0, *ends], ends))
    ]


def lengths_by_sequence(chunks: list) -> list[list[int]]:
    """Return the chunk lengths of each sequence, asserting that its chunks are contiguous from offset 0."""
    sequences = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sum(sequences[chunk.sequence_id])
        sequences[chunk.sequence_id].append(chunk.length)
    return list(sequences.values())


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    encoder, tokenizer = encoders
    ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, END_ID]
        for text in texts
    ]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


@pytest.mark.parametrize(
    ("rules", "lengths", "expected"),
    [
        (PackingConfig(10), [6, 5, 4, 3, 2], [0, 1, 0, 1, 1]),
        (PackingConfig(10), [5, 7, 3], [0, 1, 1]),
        (PackingConfig(10, choice="dot"), [5, 7, 3], [0, 1, 1]),
        (PackingConfig(10, max_documents=2), [1, 1, 1], [0, 0, 1]),
        (PackingConfig(10, max_attention=40), [5, 4, 3], [0, 1, 0]),
        (PackingConfig(10, 4, weights=(1, 0, 0)), [8, 3, 3, 1], [0, 1, 1, 0]),
        (PackingConfig(10, 4, weights=(1, 1, 0)), [8, 3, 3, 1], [0, 1, 1, 1]),
    ],
)
def test_best_fit_matches_hand_computed_assignments(rules, lengths, expected):
    assert pack_best_fit(np.array(lengths), rules)[0].tolist() == expected


@pytest.mark.parametrize(
    "rules", [PackingConfig(64, 3), PackingConfig(64, 5, 1_700, (1, 1, 1), "dot")]
)
def test_packs_edge_case_rows_losslessly_within_capacity_limits(
    spark, vocabulary, token_ids, rules
):
    rows = [
        *EDGE_CASE_DOCS,
        *[(doc_id, prose(doc_id, doc_id % 9)) for doc_id in range(80)],
    ]
    packed_df = pack_documents(
        documents(spark, rows), vocabulary, rules, shard_bytes=50_000
    )
    chunks = packed_df.collect()
    expected = [
        chunk
        for doc_id, text in rows
        for chunk in reference_chunks(doc_id, token_ids(text), rules.piece_tokens)
    ]
    assert sort_rows(chunk[:5] for chunk in chunks) == sort_rows(expected)
    for lengths in lengths_by_sequence(chunks):
        assert (
            [sum(lengths), len(lengths), sum(np.square(lengths))] <= rules.capacities
        ).all()
    assembled = [
        (doc_id, row.ids[4 * (end - length) : 4 * end])
        for row in assemble_sequences(packed_df).collect()
        for doc_id, length, end in zip(
            row.doc_ids, row.lengths, accumulate(row.lengths)
        )
    ]
    assert sort_rows(assembled) == sort_rows((chunk[0], chunk[4]) for chunk in expected)


def test_stored_documents_pack_into_near_optimal_sequence_count(
    spark, tiny_data, token_ids
):
    chunks = packed_pieces(spark, tiny_data).collect()
    texts = read_stored_texts(tiny_data)
    expected = [
        chunk
        for doc_id, text in texts
        for chunk in reference_chunks(doc_id, token_ids(text), 1024)
    ]
    assert sorted(chunk[:5] for chunk in chunks) == sorted(
        (*chunk[:4], zlib.crc32(chunk[4])) for chunk in expected
    )
    sequence_lengths = [sum(lengths) for lengths in lengths_by_sequence(chunks)]
    assert max(sequence_lengths) <= 1024 and len(sequence_lengths) <= math.ceil(
        1.03 * sum(sequence_lengths) / 1024
    )


def test_null_and_empty_texts_are_balanced_across_partitions(spark, vocabulary):
    docs = documents(
        spark, [(doc_id, "" if doc_id % 2 else None) for doc_id in range(1_000)]
    )
    packed_df = pack_documents(docs, vocabulary, shard_bytes=100 * MIN_ROW_BYTES)
    partition_counts_df = (
        packed_df.withColumn("task", F.spark_partition_id()).groupBy("task").count()
    )
    partition_sizes = [count for _, count in partition_counts_df.collect()]
    assert sum(partition_sizes) == 1_000 and max(partition_sizes) <= 110
