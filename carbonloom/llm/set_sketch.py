"""SetSketch (Ertl, "SetSketch: Filling the Gap between MinHash and HyperLogLog", 2021).

Each element is hashed to one exponentially distributed value per register. A register stores the
minimum over the set, quantized on a log scale to fit in one byte. Sketches merge by element-wise
maximum. As with MinHash, two sets match on a register with probability at least their Jaccard
similarity.
"""

import numpy as np

from carbonloom.llm.words import HASH_STRIDE, mix_bits

NUM_REGISTERS = 256

# With this base and rate, one byte covers cardinalities from 1 to about 100 million.
_BASE = 1.1
_RATE = 20.0


def sketch_sets(elements: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Build one row of registers per set. An empty set yields all zeros.

    ``elements`` holds the concatenated 64-bit elements of sets with the given ``sizes``. Each
    element's values are generated in ascending order with exponential spacings, and each value goes
    to a random register. An element is pruned once its values exceed every register minimum of its
    set, usually after the first draw.
    """
    minima = np.full((len(sizes), NUM_REGISTERS), np.inf)
    set_ids = np.repeat(np.arange(len(sizes)), sizes)
    last_values = np.zeros(len(elements))
    num_draws = 0
    while len(elements):
        draw_ids = np.arange(
            num_draws + 1, num_draws + 2 + num_draws // 2, dtype=np.uint64
        )
        bits = mix_bits(elements + draw_ids[:, None] * HASH_STRIDE)
        values = last_values - np.log(
            ((bits >> 11).view(np.int64) + 1) * 2.0**-53
        ).cumsum(axis=0)
        register_idx = set_ids * NUM_REGISTERS + (
            bits.view(np.int64) & (NUM_REGISTERS - 1)
        )
        np.minimum.at(minima.ravel(), register_idx.ravel(), values.ravel())
        active = np.flatnonzero(values[-1] < minima.max(axis=1)[set_ids])
        elements = elements[active]
        set_ids = set_ids[active]
        last_values = values[-1][active]
        num_draws += len(draw_ids)
    levels = 1 - np.log(minima / (_RATE * NUM_REGISTERS)) / np.log(_BASE)
    return np.clip(levels, 0, 255).astype(np.uint8)


def merge_sketches(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the sketch of the union of two sets."""
    return np.maximum(left, right)


def estimate_jaccard(
    num_greater: np.ndarray,
    num_less: np.ndarray,
    size_a: np.ndarray,
    size_b: np.ndarray,
) -> np.ndarray:
    """Return the maximum-likelihood Jaccard similarity for pairs of sets of known, positive size.

    ``num_greater`` and ``num_less`` count the registers where set A's value is greater or less than
    set B's. Their joint likelihood is concave in the similarity, so the maximum is found by
    bisection on the derivative.
    """
    frac_a = size_a / (size_a + size_b)
    frac_b = size_b / (size_a + size_b)
    num_equal = NUM_REGISTERS - num_greater - num_less
    scale = 1 - 1 / _BASE
    estimate = step = np.minimum(size_a / size_b, size_b / size_a) / 2
    for _ in range(8):
        term_a = 1 - scale * (frac_a - frac_b * estimate)
        term_b = 1 - scale * (frac_b - frac_a * estimate)
        # The probabilities of the three outcomes (greater, less, equal) are scaled by log(_BASE).
        p_greater = -np.log(term_a)
        p_less = -np.log(term_b)
        equal_term = num_equal / (np.log(_BASE) - p_greater - p_less)
        slope = frac_b / term_a * (equal_term - num_greater / p_greater)
        slope += frac_a / term_b * (equal_term - num_less / p_less)
        step = step / 2
        estimate = estimate + np.copysign(step, slope)
    return estimate
