"""SetSketch (Ertl, 2021): a mergeable, locality-sensitive sketch of a set.

Each element draws an exponentially distributed value per register, and each register stores the truncated
logarithm of its minimum. Two sets therefore match on a register with probability close to their Jaccard
similarity, and the sketch of their union is the element-wise maximum of their sketches.
"""

import numpy as np

from starcast.llm.ragged import Ragged
from starcast.llm.text import GOLDEN_GAMMA, mix_hashes

# The paper's parameters for 16-bit registers, which support sets of up to 10 ** 18 elements.
BASE, RATE, MAX_REGISTER = 1.001, 20, 2**16 - 1
_SETS_PER_BATCH = 64
_MAX_POINTS_PER_BATCH = 256


def compute_sketches(sets: Ragged, num_registers: int) -> np.ndarray:
    """Compute one row of registers per set of 64-bit hashes. An empty set yields all zeros."""
    sketches = np.zeros((len(sets), num_registers), np.uint16)
    for start in range(0, len(sets), _SETS_PER_BATCH):
        bounds = sets.bounds[start : start + _SETS_PER_BATCH + 1]
        minima = _compute_register_minima(
            Ragged(sets.values[bounds[0] : bounds[-1]], bounds - bounds[0]),
            num_registers,
        )
        sketches[start : start + _SETS_PER_BATCH] = np.clip(
            np.floor(1 - np.log(minima) / np.log(BASE)), 0, MAX_REGISTER
        )
    return sketches


def _compute_register_minima(sets: Ragged, num_registers: int) -> np.ndarray:
    """Compute the minimum value drawn for each register of each set.

    Each element generates ascending values with exponential spacing, each assigned to a random register.
    It can therefore stop early once it exceeds all of its set's minima, which takes one value for a large set.
    """
    minima = np.full((len(sets), num_registers), np.inf)
    rng_state = sets.values
    set_indices = sets.owners
    last_values = np.zeros(len(sets.values))
    num_points = 1
    while len(rng_state):
        next_states = (
            rng_state
            + GOLDEN_GAMMA * np.arange(1, num_points + 1, dtype=np.uint64)[:, None]
        )
        random_bits = mix_hashes(next_states)
        values = last_values - np.cumsum(
            np.log(((random_bits >> 20).view(np.int64) + 0.5) * 2.0**-44), axis=0
        )
        flat_indices = set_indices * num_registers + (
            (random_bits & (2**20 - 1)).view(np.int64) * num_registers >> 20
        )
        np.minimum.at(minima.ravel(), flat_indices.ravel(), values.ravel())
        active = np.flatnonzero(values[-1] < minima.max(axis=1)[set_indices])
        rng_state = next_states[-1, active]
        set_indices = set_indices[active]
        last_values = values[-1, active]
        num_points = min(num_points + num_points // 2 + 1, _MAX_POINTS_PER_BATCH)
    return minima / (RATE * num_registers)


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge two sketches into the sketch of their sets' union."""
    return np.maximum(left, right)


def band_keys(sketches: np.ndarray, band_size: int) -> np.ndarray:
    """Hash every `band_size` registers of each sketch to a 64-bit LSH key. Different bands give different keys."""
    num_bands = sketches.shape[1] // band_size
    keys = mix_hashes(np.arange(1, num_bands + 1, dtype=np.uint64))
    for offset in range(band_size):
        keys = mix_hashes(
            keys + sketches[:, offset : num_bands * band_size : band_size]
        )
    return keys.view(np.int64)


def similarity(
    sketch: np.ndarray, size: int, others: np.ndarray, other_sizes: np.ndarray
) -> np.ndarray:
    """Estimate the Jaccard similarity of one non-empty set to each of several others by maximum likelihood.

    With u and v the sets' fractions of their combined size, a register is larger, smaller or equal with
    probabilities u - vJ, v - uJ and J, to within BASE - 1. The likelihood is maximised at the root of a quadratic.
    """
    frac_larger = (sketch > others).mean(axis=1)
    frac_smaller = (sketch < others).mean(axis=1)
    size_ratio = size / other_sizes
    root_midpoint = (
        size_ratio * (1 - frac_larger) + (1 - frac_smaller) / size_ratio
    ) / 2
    return root_midpoint - np.sqrt(
        np.maximum(root_midpoint**2 - (1 - frac_larger - frac_smaller), 0)
    )
