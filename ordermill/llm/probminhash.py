"""Weighted word shingles, their probability Jaccard similarity, and ProbMinHash signatures that estimate it.

See Moulton and Jiang, "Maximally Consistent Sampling and the Jaccard Index of Probability Distributions" (2018),
and Ertl, "ProbMinHash: A Class of Locality-Sensitive Hash Algorithms for the (Probability) Jaccard Similarity" (2020).
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from xxhash import xxh3_64_intdigest

from ordermill.llm.hashing import GOLDEN_GAMMA, mix64, window_hashes


class Shingles(NamedTuple):
    """A text's distinct shingles as sorted 64-bit hashes, with their relative frequencies as weights."""

    hashes: np.ndarray
    weights: np.ndarray


def compute_shingles(text: str, width: int) -> Shingles:
    """Return the shingles of `width` lower-cased words. A shorter or empty text produces a single shingle."""
    words = text.lower().encode().split() or [b""]
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    hashes, counts = np.unique(
        window_hashes(word_hashes, min(width, len(words))), return_counts=True
    )
    return Shingles(hashes, counts / counts.sum())


def probability_jaccard(left: Shingles, right: Shingles) -> float:
    """Compute the exact similarity: the sum over shared shingles i of 1 / sum over all j of max(x[j]/x[i], y[j]/y[i]).

    Sorting by x / y reduces the inner sums to cumulative sums. Without repeated shingles, this is the Jaccard index.
    """
    _, left_indices, right_indices = np.intersect1d(
        left.hashes, right.hashes, assume_unique=True, return_indices=True
    )
    x = left.weights[left_indices]
    y = right.weights[right_indices]
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    return float(
        np.sum(1 / ((1 - np.cumsum(x)) / x + (1 - y.sum() + np.cumsum(y)) / y))
    )


def compute_signatures(
    shingle_sets: Sequence[Shingles], num_registers: int
) -> np.ndarray:
    """Return one signature row per text. Two texts collide in a register with probability equal to their similarity.

    Each shingle drives a Poisson process, seeded by its hash, with its weight as the rate. Each arrival is assigned to
    a random register, which stores the shingle with the earliest arrival. A process stops once it passes the maximum
    arrival time across its text's registers, so n shingles and m registers take about n + m * log(m) arrivals.
    """
    hashes = np.concatenate([shingles.hashes for shingles in shingle_sets])
    rates = np.concatenate([shingles.weights for shingles in shingle_sets])
    text_indices = np.repeat(
        np.arange(len(shingle_sets)),
        [len(shingles.hashes) for shingles in shingle_sets],
    )
    elapsed = np.zeros(len(hashes))
    min_times = np.full(len(shingle_sets) * num_registers, np.inf)
    signatures = np.zeros(len(shingle_sets) * num_registers, np.uint64)
    num_drawn = 0
    while len(hashes):
        # A short text has few processes that each need many arrivals, so sample them in batches of increasing size.
        batch_size = 1 + num_drawn // 3
        random_bits = mix64(
            hashes
            + np.arange(num_drawn + 1, num_drawn + batch_size + 1, dtype=np.uint64)[
                :, None
            ]
            * GOLDEN_GAMMA
        )
        uniform = ((random_bits >> 24).view(np.int64) + 0.5) * 2.0**-40
        unscaled_times = elapsed - np.cumsum(np.log(uniform), axis=0)
        arrival_times = unscaled_times / rates
        register_indices = text_indices * num_registers + (
            (random_bits.view(np.int64) & 0xFFFFFF) * num_registers >> 24
        )
        np.minimum.at(min_times, register_indices.ravel(), arrival_times.ravel())
        min_indices = np.flatnonzero(min_times[register_indices] == arrival_times)
        signatures[register_indices.ravel()[min_indices]] = hashes[
            min_indices % len(hashes)
        ]
        active = np.flatnonzero(
            arrival_times[-1]
            < min_times.reshape(-1, num_registers).max(axis=1)[text_indices]
        )
        hashes = hashes[active]
        rates = rates[active]
        text_indices = text_indices[active]
        elapsed = unscaled_times[-1][active]
        num_drawn += batch_size
    return signatures.reshape(-1, num_registers)


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each band's registers into a signed 64-bit LSH key, returning one key per text and band."""
    keys = np.arange(1, num_bands + 1, dtype=np.uint64) * GOLDEN_GAMMA
    for registers in np.split(signatures, signatures.shape[1] // num_bands, axis=1):
        keys = mix64(keys ^ registers)
    return keys.view(np.int64)
