"""Sign random projection sketches for pruning dissimilar vector pairs (Charikar, 2002).

Each bit records which side of a random hyperplane a vector lies on. Two vectors differ in a bit
with probability equal to their angle divided by pi, regardless of magnitude.
"""

import math

import numpy as np
import pyarrow as pa

SKETCH_BITS = 256
SKETCH_BYTES = SKETCH_BITS // 8
MISS_RATE = 1e-6


def generate_hyperplanes(dim: int, seed: int) -> np.ndarray:
    """Generate random hyperplanes for `dim`-dimensional vectors, one per matrix column."""
    return np.random.default_rng([seed, dim]).standard_normal((dim, SKETCH_BITS))


def compute_sketches(vectors: np.ndarray, hyperplanes: np.ndarray) -> np.ndarray:
    """Return a sketch of `SKETCH_BYTES` bytes for each row of `vectors`."""
    return np.packbits(vectors @ hyperplanes > 0, axis=1)


def hamming_distances(
    sketches: pa.Array, left_indices: np.ndarray, right_indices: np.ndarray
) -> np.ndarray:
    """Return the Hamming distance between the sketches at each pair of indices."""
    words = np.frombuffer(b"".join(sketches.to_pylist()), np.uint64).reshape(
        len(sketches), -1
    )
    return np.bitwise_count(words[left_indices] ^ words[right_indices]).sum(axis=1)


def most_differing_bits(cosine: float) -> int:
    """Return the Hamming distance that pairs at this cosine exceed with probability <= `MISS_RATE`."""
    flip_prob = math.acos(min(cosine, 1)) / math.pi
    tail_prob = 0.0
    for bits in range(SKETCH_BITS, 0, -1):
        tail_prob += (
            math.comb(SKETCH_BITS, bits)
            * flip_prob**bits
            * (1 - flip_prob) ** (SKETCH_BITS - bits)
        )
        if tail_prob > MISS_RATE:
            return bits
    return 0
