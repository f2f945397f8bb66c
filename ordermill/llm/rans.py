"""Entropy coding for blocks of token ids, using a static range asymmetric numeral system (rANS).

See Duda, "Asymmetric Numeral Systems" (2013), and Giesen, "Interleaved Entropy Coders" (2014). Token i is assigned to
lane i mod `lanes`. Each lane has a 64-bit state and all lanes share one stream of 32-bit words, so each step is
vectorized across lanes. Block layout (all integers are little-endian):

    header       "RANS", frequency table CRC-32, token count, lane count, tokens per span (4 bytes each)
    checkpoints  per span: word offset (4), CRC-32 of its ids as 32-bit integers (4), lane states (8 each)
    words        4 bytes each
    trailer      CRC-32 of all preceding bytes

Decoding a block requires only the frequency table, and each span can be decoded independently from its checkpoint.
"""

import struct
import zlib
from functools import cached_property

import numpy as np

PRECISION = 20
_MAGIC = b"RANS"
_HEADER = struct.Struct("<4sIIII")
_TRAILER = struct.Struct("<I")
_MIN_STATE = 1 << 31
_MAX_LANES = 1024
_STEPS_PER_SPAN = 256


class CorruptBlockError(ValueError):
    """Raised when a block fails checksum validation or was encoded with a different frequency table."""


class FrequencyTable:
    """Token id frequencies, quantized to a total of 2 ** PRECISION slots."""

    def __init__(self, frequencies: np.ndarray):
        self.frequencies = np.asarray(frequencies, np.uint64)
        if self.frequencies.sum() != 1 << PRECISION:
            raise ValueError(f"Frequencies must add up to 2 ** {PRECISION}")
        self.starts = np.cumsum(self.frequencies) - self.frequencies
        self.checksum = checksum(self.frequencies)

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "FrequencyTable":
        """Normalize id counts. Each observed id gets at least one slot; the most frequent gets the remainder."""
        observed = counts > 0
        frequencies = observed + (
            counts / max(counts.sum(), 1) * ((1 << PRECISION) - observed.sum())
        ).astype(np.int64)
        frequencies[counts.argmax()] += (1 << PRECISION) - frequencies.sum()
        return cls(frequencies)

    @cached_property
    def owners(self) -> np.ndarray:
        """Lookup table from slot to token id."""
        return np.repeat(
            np.arange(len(self.frequencies), dtype=np.uint32),
            self.frequencies.astype(np.int64),
        )


def checksum(ids: np.ndarray) -> int:
    """Return the CRC-32 of `ids` serialized as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids.astype("<u4", copy=False))


def encode_block(ids: np.ndarray, table: FrequencyTable) -> bytes:
    """Encode `ids` as a block, processing them in reverse so that they decode in their original order."""
    num_lanes = min(max(len(ids) // _STEPS_PER_SPAN, 1), _MAX_LANES)
    span_size = num_lanes * _STEPS_PER_SPAN
    checkpoints = np.zeros(-(-len(ids) // span_size), _checkpoint_dtype(num_lanes))
    frequencies = table.frequencies[ids]
    starts = table.starts[ids]
    if not frequencies.all():
        raise ValueError("An id has no slot in the frequency table")
    states = np.full(num_lanes, _MIN_STATE, np.uint64)
    words, words_written = [np.zeros(0, "<u4")], 0
    for pos in reversed(range(0, len(ids), num_lanes)):
        frequency = frequencies[pos : pos + num_lanes]
        state = states[: len(frequency)]
        renorm_lanes = np.flatnonzero(state >> (63 - PRECISION) >= frequency)
        words.append(state[renorm_lanes].astype("<u4"))
        words_written += len(renorm_lanes)
        state[renorm_lanes] >>= 32
        quotient, remainder = np.divmod(state, frequency)
        state[:] = (quotient << PRECISION) + remainder + starts[pos : pos + num_lanes]
        if pos % span_size == 0:
            checkpoints[pos // span_size] = (
                words_written,
                checksum(ids[pos : pos + span_size]),
                states,
            )
    checkpoints["word"] = words_written - checkpoints["word"]
    header = _HEADER.pack(_MAGIC, table.checksum, len(ids), num_lanes, span_size)
    body = header + checkpoints.tobytes() + np.concatenate(words[::-1]).tobytes()
    return body + _TRAILER.pack(zlib.crc32(body))


def decode_block(
    block: bytes, table: FrequencyTable, start: int = 0, stop: int | None = None
) -> np.ndarray:
    """Return the ids in the range [`start`, `stop`), all by default. Only spans overlapping the range are decoded."""
    body = memoryview(block)[: -_TRAILER.size]
    if len(body) < _HEADER.size or block[len(body) :] != _TRAILER.pack(
        zlib.crc32(body)
    ):
        raise CorruptBlockError("The block's checksum does not match")
    magic, table_checksum, num_tokens, num_lanes, span_size = _HEADER.unpack_from(body)
    if (magic, table_checksum) != (_MAGIC, table.checksum):
        raise CorruptBlockError("The block was not written with this frequency table")
    checkpoints = np.frombuffer(
        body, _checkpoint_dtype(num_lanes), -(-num_tokens // span_size), _HEADER.size
    )
    words = np.frombuffer(body, "<u4", offset=_HEADER.size + checkpoints.nbytes)
    stop = num_tokens if stop is None else stop
    ids = np.empty(num_tokens, np.uint32)
    for span_index in range(start // span_size, -(-stop // span_size)):
        _decode_span(
            ids[span_index * span_size : (span_index + 1) * span_size],
            checkpoints[span_index],
            words,
            table,
        )
    return ids[start:stop]


def _decode_span(
    ids: np.ndarray, checkpoint: np.void, words: np.ndarray, table: FrequencyTable
) -> None:
    states = checkpoint["states"].copy()
    word_offset = int(checkpoint["word"])
    for pos in range(0, len(ids), len(states)):
        state = states[: len(ids) - pos]
        slot = state & ((1 << PRECISION) - 1)
        ids[pos : pos + len(state)] = decoded_ids = table.owners.take(
            slot.view(np.int64)
        ).astype(np.int64)
        state[:] = (
            table.frequencies.take(decoded_ids) * (state >> PRECISION)
            + slot
            - table.starts.take(decoded_ids)
        )
        renorm_lanes = np.flatnonzero(state < _MIN_STATE)
        state[renorm_lanes] = (
            state[renorm_lanes] << 32
            | words[word_offset : word_offset + len(renorm_lanes)]
        )
        word_offset += len(renorm_lanes)
    if checksum(ids) != checkpoint["checksum"]:
        raise CorruptBlockError("A span does not decode to the ids that were written")


def _checkpoint_dtype(num_lanes: int) -> np.dtype:
    return np.dtype(
        [("word", "<u4"), ("checksum", "<u4"), ("states", "<u8", (num_lanes,))]
    )
