"""HyperMinHash sketches of sets of 64-bit hashes (Yu and Weber, 2017).

Each element is hashed to a bucket and a pseudorandom value. A bucket stores only its minimum value,
in a 16-bit register: 6 bits for the leading-zero count and 10 mantissa bits after the leading one.

A short text would leave buckets empty, so its elements are rehashed in rounds of increasing values
until every bucket is filled (Dahlgaard, Knudsen and Thorup, 2017). At any set size, two registers
then match with probability equal to the sets' Jaccard similarity, apart from random collisions.
"""

import numpy as np

from shiftledger.llm.arrays import GOLDEN_GAMMA, mix64, segment_ids

MANTISSA_BITS = 10
REGISTER_DTYPE = "<u2"

# Values use 52 bits so a float represents them exactly: the round number, followed by random bits.
_VALUE_BITS = 52
_RANDOM_BITS = 36
_EMPTY = (1 << _VALUE_BITS) - 1


def compute_sketches(
    hashes: np.ndarray, sizes: np.ndarray, num_buckets: int
) -> np.ndarray:
    """Return a (sets, registers) array from the sets' concatenated `hashes` and their `sizes`."""
    minima = np.full((len(sizes), num_buckets), _EMPTY, np.uint64)
    set_ids, next_round = segment_ids(sizes), 0
    while len(hashes):
        rounds = np.arange(
            next_round, next_round + next_round // 2 + 1, dtype=np.uint64
        )[:, None]
        round_hashes = mix64(hashes + rounds * GOLDEN_GAMMA)
        bucket_ids = (
            (round_hashes >> _RANDOM_BITS) * num_buckets >> 64 - _RANDOM_BITS
        ).view(np.int64)
        values = rounds << _RANDOM_BITS | round_hashes & (1 << _RANDOM_BITS) - 1
        np.minimum.at(
            minima.ravel(), (set_ids * num_buckets + bucket_ids).ravel(), values.ravel()
        )
        needs_rehash = (minima == _EMPTY).any(axis=1)[set_ids]
        hashes = hashes[needs_rehash]
        set_ids = set_ids[needs_rehash]
        next_round = next_round + len(rounds)
    fraction, bit_length = np.frexp(minima.clip(1))
    mantissa = np.ldexp(fraction - 0.5, MANTISSA_BITS + 1).astype(np.int32)
    return ((_VALUE_BITS - bit_length) << MANTISSA_BITS | mantissa).astype(
        REGISTER_DTYPE
    )


def compute_band_keys(registers: np.ndarray, band_size: int) -> np.ndarray:
    """Hash each band's index and `band_size` registers to a 64-bit key, with shape (sets, bands)."""
    bands = registers.reshape(len(registers), -1, band_size)
    keys = mix64(np.arange(1, bands.shape[1] + 1))
    for offset in range(band_size):
        keys = mix64(keys + bands[:, :, offset])
    return keys.view(np.int64)


def estimate_jaccard(
    left: np.ndarray, right: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray
) -> np.ndarray:
    """Estimate Jaccard similarity as the collision-corrected fraction of matching registers."""
    collision_rates = estimate_collision_rates(
        left_sizes.astype(float), right_sizes.astype(float)
    )
    return ((left == right).mean(axis=1) - collision_rates) / (1 - collision_rates)


def estimate_collision_rates(
    left_sizes: np.ndarray, right_sizes: np.ndarray
) -> np.ndarray:
    """Estimate the probability that two disjoint sets' minima round to the same register value.

    Minima are exponentially distributed with rates proportional to the set sizes. The mean relative
    width of a register's value range is 1 / (2 ln 2) of a mantissa step.
    """
    relative_width = 2.0**-MANTISSA_BITS / (2 * np.log(2))
    return relative_width * left_sizes * right_sizes / (left_sizes + right_sizes) ** 2
