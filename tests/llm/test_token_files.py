import zlib
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from tests.llm.corpus import EDGE_CASE_DOCS, documents, place, prose, read_stored_texts
from tillsight.llm import token_files
from tillsight.llm.queries import stored_tokens
from tillsight.llm.rans import RansCodec, CorruptBlockError, normalize_frequencies
from tillsight.llm.token_files import read_token_files, write_token_files
from tillsight.sources.tables import MissingInputError

TOKEN_IDS = np.random.default_rng(0).zipf(1.4, 70_001) % 50_000
CODER = RansCodec(normalize_frequencies(np.bincount(TOKEN_IDS)))


def reference_documents(rows: list[tuple], tokenize) -> list[tuple]:
    encoded = [
        (doc_id, np.array(tokenize(text), "<u4"))
        for doc_id, text in sorted(rows, key=place)
    ]
    offsets = accumulate((len(ids) for _, ids in encoded), initial=0)
    return [
        (doc_id, offset, len(ids), ids.tobytes())
        for (doc_id, ids), offset in zip(encoded, offsets)
    ]


@settings(max_examples=40, deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 2, 70_000]), min_size=1, max_size=9),
    st.integers(0, 400),
)
def test_blocks_round_trip(pattern, copies):
    ids = np.tile(pattern, copies)
    codec = RansCodec(normalize_frequencies(np.bincount(pattern) ** 9))
    assert codec.decode(codec.encode(ids)).tolist() == ids.tolist()


def test_block_compresses_near_entropy_and_decodes_from_any_checkpoint():
    block = CODER.encode(TOKEN_IDS)
    assert (
        len(block) * 8
        <= 1.05 * -np.log2(np.bincount(TOKEN_IDS)[TOKEN_IDS] / len(TOKEN_IDS)).sum()
    )
    for start, end in [(0, 70_001), (5, 5), (35_000, 36_000), (69_990, 70_001)]:
        assert np.array_equal(CODER.decode(block, start, end), TOKEN_IDS[start:end])


def test_corruption_is_detected_and_other_segments_still_decode():
    # The block is corrupted on purpose.
    block = CODER.encode(TOKEN_IDS)
    bit_flipped = block[:5_000] + bytes([block[5_000] ^ 4]) + block[5_001:]
    for corrupt_block in (bit_flipped, block[:-40], block[:9], b"JUNK" + block[4:]):
        with pytest.raises(CorruptBlockError):
            CODER.decode(corrupt_block)
    assert np.array_equal(CODER.decode(bit_flipped, 60_000), TOKEN_IDS[60_000:])
    with pytest.raises(CorruptBlockError):
        RansCodec(normalize_frequencies(np.bincount(TOKEN_IDS) + 1)).decode(block)
    with pytest.raises(ValueError, match="missing from the frequency table"):
        RansCodec(normalize_frequencies(np.array([1, 0]))).encode(np.array([1]))


@pytest.mark.usefixtures("many_partitions")
def test_edge_case_rows_round_trip_through_sorted_files(
    spark, vocabulary, token_ids, tmp_path, monkeypatch
):
    monkeypatch.setattr(token_files, "SLICE_BYTES", 1_000)
    rows = [*EDGE_CASE_DOCS, *[(i, prose(i, i % 40)) for i in range(200)]]
    expected = reference_documents(rows, token_ids)
    output_dir = str(tmp_path / "tokens")
    write_token_files(documents(spark, rows), output_dir, vocabulary)
    assert (
        list(map(tuple, read_token_files(spark, output_dir).orderBy("start").collect()))
        == expected
    )
    assert (
        sorted(
            map(tuple, read_token_files(spark, output_dir, range(37, 120)).collect())
        )
        == expected[38:121]
    )

    files = [
        pq.read_table(file)["doc_ids"].to_pylist()
        for file in sorted(tmp_path.glob("tokens/blocks/*.parquet"))
    ]
    assert 1 < len(files) < sum(map(len, files))
    assert [doc_id for blocks in files for block in blocks for doc_id in block] == [
        row[0] for row in expected
    ]
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(documents(spark, []), output_dir, vocabulary)
    with pytest.raises(MissingInputError):
        read_token_files(spark, str(tmp_path))


def test_stored_tokens_match_tokenizer_output(spark, tiny_data, token_ids):
    expected = [
        (*row[:3], zlib.crc32(row[3]))
        for row in reference_documents(read_stored_texts(tiny_data), token_ids)
    ]
    assert sorted(map(tuple, stored_tokens(spark, tiny_data).collect())) == expected
