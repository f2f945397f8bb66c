"""Column expressions for sliding-window SimHash fingerprints and multi-index keys for near-duplicate search.

See Charikar, "Similarity Estimation Techniques from Rounding Algorithms" (2002), and Norouzi, Punjani and Fleet, "Fast
Search in Hamming Space with Multi-Index Hashing" (2012).

A fingerprint bit is set if it is set in the majority of the window's word hashes. The 63 bit counts are packed into
7 longs of 9 counters each, so summing two sets of counts takes 7 additions. Bits are counted in chunks of 1, 2, 4, ...
words. A window is two or three chunks long, and one starts at every chunk.
"""

from collections.abc import Callable, Collection
from functools import reduce
from itertools import combinations
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    bit_count,
    coalesce,
    col,
    explode,
    get,
    inline,
    lit,
    shiftleft,
    shiftright,
    struct,
    transform,
    when,
    zip_with,
)

from ordermill.llm.corpus import bind_once, index_range, int_divide

NUM_BLOCKS = 4
# Maps each window width to its chunk size. The packed counters support up to 126 words.
STRIDES = {
    chunks * stride: stride for stride in (1, 2, 4, 8, 16, 32) for chunks in (2, 3)
} | {1: 1}

_BLOCK_BITS = 16
_NUM_COUNTER_LONGS = 7
_COUNTER_LOW_BITS = sum(1 << (_NUM_COUNTER_LONGS * counter) for counter in range(9))
_MAX_DIRECT_CHUNK_SIZE = 4

FeatureFn = Callable[[Column, Column], Column]


def with_window_fingerprints(
    df: DataFrame,
    hashes: Column | str,
    widths: Collection[int],
    feature_fn: FeatureFn = lambda word, i: word,
) -> DataFrame:
    """Return one row per window of the given widths over the `hashes` array, with `width`, `start` and `fingerprint`.

    `feature_fn` maps a word's hash and array index to the feature hash whose bits are counted.
    """
    hashes = col(hashes) if isinstance(hashes, str) else hashes
    chunk_counts = _with_chunk_bit_counts(
        df.withColumn("_hashes", hashes), widths, feature_fn
    )
    start, width = col("start"), col("width")
    windows = chunk_counts.withColumn("width", explode("widths")).filter(
        start + width <= F.size("_hashes")
    )
    bit_counts = [
        reduce(
            add,
            [
                when(width > n * col("stride"), col(f"part{n}")[lane]).otherwise(0)
                for n in range(3)
            ],
        )
        for lane in range(_NUM_COUNTER_LONGS)
    ]
    return windows.select(
        *df.columns,
        width,
        start,
        _majority_bits(bit_counts, width).alias("fingerprint"),
    )


def fingerprint(hashes: Column) -> Column:
    """Compute the fingerprint of a single window from its word hashes."""
    bit_counts = aggregate(
        hashes,
        _zero_bit_counts(),
        lambda acc, word: zip_with(acc, _count_bits([word]), add),
    )
    return bind_once(
        bit_counts,
        lambda counts: _majority_bits(
            [counts[lane] for lane in range(_NUM_COUNTER_LONGS)], F.size(hashes)
        ),
    )


def block_keys(value: Column, width: Column) -> Column:
    """Return one join key per fingerprint block. Keys include the width, so only windows of equal width match."""
    blocks = [
        shiftright(value, _BLOCK_BITS * block).bitwiseAND((1 << _BLOCK_BITS) - 1)
        for block in range(NUM_BLOCKS)
    ]
    return array(
        *[
            shiftleft(width * NUM_BLOCKS + block, _BLOCK_BITS) + bits
            for block, bits in enumerate(blocks)
        ]
    )


def multi_probe_keys(key: Column, radius: int) -> Column:
    """Return the keys to index a block under, so that every fingerprint within `radius` bits matches on some block.

    If two fingerprints differ in at most `radius` bits, some block differs in at most `radius // NUM_BLOCKS` bits.
    """
    bit_flips = [
        bits
        for count in range(radius // NUM_BLOCKS + 1)
        for bits in combinations(range(_BLOCK_BITS), count)
    ]
    return transform(
        lit([sum(1 << bit for bit in bits) for bits in bit_flips]),
        lambda mask: key.bitwiseXOR(mask),
    )


def hamming_distance(left: Column, right: Column) -> Column:
    """Return the Hamming distance between two fingerprints."""
    return bit_count(left.bitwiseXOR(right))


def _with_chunk_bit_counts(
    df: DataFrame, widths: Collection[int], feature_fn: FeatureFn
) -> DataFrame:
    """Return one row per `stride` and `start` in `_hashes`, with its `widths` and the next three chunks' bit counts.

    Spark interprets higher-order functions but generates code for other expressions, so counting a small chunk inline
    three times is faster than counting it once into an array. For large chunks, the unrolled code would be too long for
    the JVM to compile.
    """
    strides = sorted({STRIDES[width] for width in widths})
    hashes = col("_hashes")
    stride = col("stride")
    chunk_index = col("number")
    is_direct = max(strides) <= _MAX_DIRECT_CHUNK_SIZE

    def count_from_words(chunk: Column) -> Column:
        positions = [chunk * stride + offset for offset in range(max(strides))]
        words = [
            when(stride > offset, feature_fn(get(hashes, pos), pos))
            for offset, pos in enumerate(positions)
        ]
        return _count_bits([coalesce(word, lit(0)) for word in words])

    def count_from_levels(chunk: Column) -> Column:
        return coalesce(
            *[when(stride == size, get(f"level{size}", chunk)) for size in strides]
        )

    if not is_direct:
        df = _with_level_bit_counts(df, transform(hashes, feature_fn), strides)
    stride_specs = [
        struct(lit(size), lit([width for width in widths if STRIDES[width] == size]))
        for size in strides
    ]
    with_strides = df.select("*", inline(array(stride_specs)).alias("stride", "widths"))
    chunks = with_strides.withColumn(
        "number", explode(index_range(int_divide(F.size(hashes), stride).cast("int")))
    )
    count_fn = count_from_words if is_direct else count_from_levels
    return chunks.withColumns(
        {"start": chunk_index * stride}
        | {f"part{n}": count_fn(chunk_index + n) for n in range(3)}
    )


def _with_level_bit_counts(
    df: DataFrame, hashes: Column, strides: Collection[int]
) -> DataFrame:
    """Add `levelN`, the bit counts of all N-word chunks, for each stride N. Each level is built from the previous."""
    chunk_size = min(_MAX_DIRECT_CHUNK_SIZE, *strides)

    def split_into_chunks(values: Column) -> Column:
        indices = index_range(int_divide(F.size(values), chunk_size).cast("int"))
        return transform(
            indices, lambda i: F.slice(values, i * chunk_size + 1, chunk_size)
        )

    def sum_adjacent_pairs(level: Column) -> Column:
        pair_indices = index_range(shiftright(F.size(level), 1))
        return transform(
            pair_indices, lambda i: zip_with(level[2 * i], level[2 * i + 1], add)
        )

    base_level = transform(
        bind_once(hashes, split_into_chunks),
        lambda words: _count_bits([words[i] for i in range(chunk_size)]),
    )
    levels = df.withColumn(f"level{chunk_size}", base_level)
    size = chunk_size
    while size < max(strides):
        levels = levels.withColumn(
            f"level{2 * size}", sum_adjacent_pairs(col(f"level{size}"))
        )
        size = 2 * size
    return levels


def _count_bits(hashes: list[Column]) -> Column:
    lanes = [
        [shiftright(word, lane).bitwiseAND(_COUNTER_LOW_BITS) for word in hashes]
        for lane in range(_NUM_COUNTER_LONGS)
    ]
    return array(*[reduce(add, lane_bits) for lane_bits in lanes])


def _zero_bit_counts() -> Column:
    return array_repeat(lit(0).cast("long"), _NUM_COUNTER_LONGS)


def _majority_bits(bit_counts: list[Column], width: Column) -> Column:
    """Return the bitwise majority. Adding the bias sets a counter's top bit if its count exceeds half of `width`."""
    bias = (63 - shiftright(width, 1)).cast("long") * _COUNTER_LOW_BITS
    bits = [
        shiftright(lane + bias, _NUM_COUNTER_LONGS - 1).bitwiseAND(_COUNTER_LOW_BITS)
        for lane in bit_counts
    ]
    # Make the result non-nullable; otherwise a join on it would evaluate it a second time to filter out nulls.
    return coalesce(
        reduce(Column.bitwiseOR, map(shiftleft, bits, range(_NUM_COUNTER_LONGS))),
        lit(0),
    )
