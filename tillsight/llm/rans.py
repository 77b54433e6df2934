"""Compress blocks of token ids with static, interleaved rANS coding (Duda, 2013; Giesen, 2014).

Token i of a block is assigned to lane i mod ``n_lanes``. Each lane has a 64-bit state, and all lanes share
one stream of 32-bit words, so NumPy can vectorize across them. The block layout is little-endian:

- a header: the magic bytes ``RANS``, then the id count, lane count and ids per segment, 32 bits each;
- a checkpoint per segment: the offset of its first word, the CRC-32 of its ids, and the state of every lane;
- the word stream.

Decoding can start at any checkpoint, and requires only the block and the frequency table.
"""

import struct
import zlib

import numpy as np

from tillsight.llm.tasks import lengths_to_offsets

PRECISION = 20
MAX_LANES = 1024
SEGMENT_STEPS = 512

_HEADER_FORMAT = "<4sIII"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_MAGIC = b"RANS"
_STATE_LOWER_BOUND = 2**31


class CorruptBlockError(ValueError):
    """Raised when a block is corrupt or was encoded with a different frequency table."""


def normalize_frequencies(counts: np.ndarray) -> np.ndarray:
    """Scale per-id counts to sum to ``2 ** PRECISION``, with at least 1 for each id that occurs."""
    is_present = counts > 0
    remaining_slots = 2**PRECISION - is_present.sum()
    if remaining_slots < 0:
        raise ValueError(f"At most {2**PRECISION} different ids can be coded")
    frequencies = (counts / max(1, counts.sum()) * remaining_slots).astype(
        np.int64
    ) + is_present
    frequencies[counts.argmax()] += 2**PRECISION - frequencies.sum()
    return frequencies


class RansCodec:
    """Encodes and decodes blocks using a frequency table from :func:`normalize_frequencies`."""

    def __init__(self, frequencies: np.ndarray):
        self._frequencies = frequencies.astype(np.uint64)
        self._first_slots = lengths_to_offsets(frequencies).astype(np.uint64)
        self._slot_ids = np.repeat(
            np.arange(len(frequencies), dtype=np.uint32), frequencies
        )

    def encode(self, ids: np.ndarray) -> bytes:
        """Encode ``ids`` as one block. They are encoded in reverse so that they decode in their original order."""
        if not self._frequencies[ids].all():
            raise ValueError("An id is missing from the frequency table")
        n_lanes = min(MAX_LANES, len(ids) // (2 * SEGMENT_STEPS) + 1)
        ids_per_segment = n_lanes * SEGMENT_STEPS
        checkpoints = np.zeros(
            -(-len(ids) // ids_per_segment), _checkpoint_dtype(n_lanes)
        )
        states = np.full(n_lanes, _STATE_LOWER_BOUND, np.uint64)
        encoded_segments = []
        for index in reversed(range(len(checkpoints))):
            segment = ids[
                index * ids_per_segment : (index + 1) * ids_per_segment
            ].astype("<u4")
            encoded_segments.insert(0, self._encode_segment(segment, states))
            checkpoints[index] = 0, zlib.crc32(segment), states
        checkpoints["first_word"] = lengths_to_offsets(
            [len(words) for words in encoded_segments]
        )[:-1]
        return b"".join(
            [
                struct.pack(_HEADER_FORMAT, _MAGIC, len(ids), n_lanes, ids_per_segment),
                checkpoints.tobytes(),
                *encoded_segments,
            ]
        )

    def decode(
        self, block: bytes, start: int = 0, end: int | None = None
    ) -> np.ndarray:
        """Return the ids at positions ``[start, end)``, decoding and verifying only the segments that contain them."""
        try:
            magic, n_ids, n_lanes, ids_per_segment = struct.unpack_from(
                _HEADER_FORMAT, block
            )
            end = n_ids if end is None else end
            if (
                magic != _MAGIC
                or not 0 < n_lanes <= MAX_LANES
                or ids_per_segment != n_lanes * SEGMENT_STEPS
                or end > n_ids
            ):
                raise ValueError("its header is wrong")
            checkpoints = np.frombuffer(
                block,
                _checkpoint_dtype(n_lanes),
                -(-n_ids // ids_per_segment),
                _HEADER_BYTES,
            )
            words = np.frombuffer(
                block, "<u4", offset=_HEADER_BYTES + checkpoints.nbytes
            )
            segments = [np.empty(0, "<u4")]
            for index in range(start // ids_per_segment, -(-end // ids_per_segment)):
                first_word, checksum, states = checkpoints[index].item()
                size = min(ids_per_segment, n_ids - index * ids_per_segment)
                segments.append(
                    self._decode_segment(
                        size, states.astype(np.uint64), words[first_word:]
                    )
                )
                if zlib.crc32(segments[-1]) != checksum:
                    raise ValueError(f"segment {index} fails its checksum")
        except (ValueError, struct.error) as error:
            raise CorruptBlockError(f"The block cannot be decoded: {error}") from error
        return np.concatenate(segments)[start % ids_per_segment :][: end - start]

    def _encode_segment(self, ids: np.ndarray, states: np.ndarray) -> np.ndarray:
        frequencies = self._frequencies[ids]
        first_slots = self._first_slots[ids]
        words = []
        for start in reversed(range(0, len(ids), len(states))):
            frequency = frequencies[start : start + len(states)]
            state = states[: len(frequency)]
            renorm_lanes = np.flatnonzero(state >> (63 - PRECISION) >= frequency)
            words.append(state[renorm_lanes].astype("<u4"))
            state[renorm_lanes] >>= 32
            quotient, remainder = np.divmod(state, frequency)
            state[:] = (
                (quotient << PRECISION)
                + remainder
                + first_slots[start : start + len(state)]
            )
        return np.concatenate(words[::-1])

    def _decode_segment(
        self, size: int, states: np.ndarray, words: np.ndarray
    ) -> np.ndarray:
        ids, word_offset = np.empty(size, "<u4"), 0
        for start in range(0, size, len(states)):
            state = states[: size - start]
            slots = state & (2**PRECISION - 1)
            decoded_ids = ids[start : start + len(state)] = self._slot_ids[
                slots.view(np.int64)
            ].astype(np.intp)
            state[:] = (
                self._frequencies[decoded_ids] * (state >> PRECISION)
                + slots
                - self._first_slots[decoded_ids]
            )
            renorm_lanes = np.flatnonzero(state < _STATE_LOWER_BOUND)
            state[renorm_lanes] = (
                state[renorm_lanes] << 32
                | words[word_offset : word_offset + len(renorm_lanes)]
            )
            word_offset += len(renorm_lanes)
        return ids


def _checkpoint_dtype(n_lanes: int) -> np.dtype:
    return np.dtype(
        [("first_word", "<u4"), ("checksum", "<u4"), ("states", "<u8", (n_lanes,))]
    )
