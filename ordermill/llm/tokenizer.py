"""Text encoding with a `tokenizers` file, with a cache to avoid re-tokenizing repeated words.

A byte-level BPE tokenizer splits text into pre-tokens and encodes each one independently. Two positions are always
pre-token boundaries, regardless of context: between a visible character and whitespace, and between a letter and a
comma or period. The segments between these boundaries are encoded once and cached. All other tokenizer types encode
the full text without caching.
"""

import json
import os
import re
from functools import lru_cache
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from ordermill.llm.tasks import prepare_workers

# Memory budget for the segment cache, shared by the workers of one task.
CACHE_BYTES = 160 << 20
_ENTRY_OVERHEAD = 120
_PIECES_PER_CALL = 256


def _build_byte_mask(pattern: bytes) -> np.ndarray:
    return np.array(
        [re.fullmatch(pattern, bytes([value])) is not None for value in range(256)]
    )


_SPACE = _build_byte_mask(rb"[ \n]")
_LETTER = _build_byte_mask(rb"[A-Za-z]")
_STOP = _build_byte_mask(rb"[.,]")
# Visible ASCII, and the lead bytes of the two-byte UTF-8 ranges that contain no whitespace.
_VISIBLE = _build_byte_mask(rb"[!-~]")
_VISIBLE_PAIR = _build_byte_mask(rb"[\xC3-\xDF]")


def default_tokenizer_file() -> str:
    """Return the path of the 50,257-token byte-level BPE vocabulary under the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def broadcast_tokenizer(spark: SparkSession, tokenizer_file: str | None) -> Broadcast:
    """Broadcast a tokenizer definition to the executors. Its size depends on the vocabulary, not on the corpus."""
    prepare_workers(spark)
    return spark.sparkContext.broadcast(
        Path(tokenizer_file or default_tokenizer_file()).read_text(encoding="utf-8")
    )


class Encoder:
    """Caching encoder that produces the same token IDs as `Tokenizer.encode(text, add_special_tokens=False)`."""

    def __init__(self, definition: str, cache_bytes: int = CACHE_BYTES):
        # Disable tokenizer parallelism because Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self.vocabulary_size = max(vocabulary.values()) + 1
        self.id_type = np.dtype("<u2" if self.vocabulary_size <= 1 << 16 else "<u4")
        self.splits_at_spaces = _splits_at_spaces(json.loads(definition))
        # In a byte-level vocabulary, each character of a token represents one byte.
        self._token_bytes = np.zeros(self.vocabulary_size, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._known: dict[bytes, bytes] = {}
        self._room = cache_bytes

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token IDs of each non-null text, packed as `id_type` into a binary value."""
        if not self.splits_at_spaces:
            encodings = self._tokenizer.encode_batch_fast(
                texts.to_pylist(), add_special_tokens=False
            )
            return pa.array(
                [
                    np.array(encoding.ids, self.id_type).tobytes()
                    for encoding in encodings
                ],
                pa.binary(),
            )
        segments = _split_into_pieces(texts)
        dict_array = segments.values.dictionary_encode()
        ids = pa.array(
            self._ids_of(dict_array.dictionary.to_numpy(zero_copy_only=False).tolist()),
            pa.binary(),
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(segments.offsets, ids.take(dict_array.indices)),
            b"",
        )

    def count(self, texts: list[str]) -> np.ndarray:
        """Return the token count of each text."""
        return (
            pc.binary_length(self.encode(pa.array(texts, pa.string()))).to_numpy()
            // self.id_type.itemsize
        )

    def _ids_of(self, segments: list[bytes]) -> list[bytes]:
        results = list(map(self._known.get, segments))
        for miss_indices in batched(
            [index for index, ids in enumerate(results) if ids is None],
            _PIECES_PER_CALL,
        ):
            uncached = [segments[index] for index in miss_indices]
            encoded = self._encode_apart(uncached)
            for index, ids in zip(miss_indices, encoded, strict=True):
                results[index] = ids
            # Frequent segments appear early, so a full cache stops accepting entries instead of evicting.
            self._room -= (
                sum(map(len, uncached))
                + sum(map(len, encoded))
                + _ENTRY_OVERHEAD * len(uncached)
            )
            if self._room > 0:
                self._known.update(zip(uncached, encoded, strict=True))
        return results

    def _encode_apart(self, segments: list[bytes]) -> list[bytes]:
        words = [segment.decode() for segment in segments]
        (encoding,) = self._tokenizer.encode_batch_fast(
            [words], is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, self.id_type)
        ends = np.searchsorted(
            np.cumsum(self._token_bytes[ids]),
            np.cumsum(list(map(len, segments))),
            side="right",
        )
        packed = ids.tobytes()
        return [
            packed[start:end]
            for start, end in pairwise([0, *(ends * ids.itemsize).tolist()])
        ]


@lru_cache(maxsize=1)
def encoder_for(definition: str, cache_bytes: int = CACHE_BYTES) -> Encoder:
    """Return one encoder per Python worker, so that the worker's tasks share its cache."""
    return Encoder(definition, cache_bytes)


def _split_into_pieces(texts: pa.Array) -> pa.ListArray:
    """Split each text into a list of segments backed by a shared data buffer."""
    texts = pa.concat_arrays([texts.cast(pa.binary())])
    offsets = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1)
    data = np.frombuffer(texts.buffers()[2], np.uint8, offsets[-1])
    is_boundary = np.zeros(len(data) + 1, bool)
    candidates = np.flatnonzero(data[2:] <= ord(".")) + 2
    curr = data[candidates]
    prev = data[candidates - 1]
    is_boundary[candidates] = (
        _SPACE[curr] & (_VISIBLE[prev] | _VISIBLE_PAIR[data[candidates - 2]])
        | _STOP[curr] & _LETTER[prev]
    )
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary).astype(np.int32)
    segments = pa.Array.from_buffers(
        pa.binary(), len(starts) - 1, [None, pa.py_buffer(starts), texts.buffers()[2]]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(starts, offsets).astype(np.int32), segments
    )


def _splits_at_spaces(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer.get("add_prefix_space") or definition.get("normalizer"))
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                (
                    "dropout",
                    "unk_token",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                ),
            )
        )
        and all(
            re.fullmatch(r"[!-+\-/-~]+", token["content"])
            and not any(map(token.get, ("lstrip", "rstrip", "single_word")))
            for token in definition.get("added_tokens", [])
        )
    )
