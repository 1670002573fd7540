"""Improved consistent weighted sampling (Ioffe, 2010) and weighted Jaccard similarity.

The probability that two weighted sets produce the same sample equals their similarity: the sum of
the element-wise minimum weights divided by the sum of the element-wise maximum weights.
"""

import numpy as np

from rollcall.llm.words import mix64

# Small enough for a batch's random numbers to fit in the CPU cache.
_ELEMENTS_PER_BATCH = 256


class WeightedSampler:
    """Draws ``n_bands * band_size`` samples from weighted sets of 64-bit elements."""

    def __init__(self, n_bands: int, band_size: int, seed: int = 0):
        self._shape = (n_bands, band_size)
        size = (5, n_bands * band_size, 1)
        self._factors = (
            np.random.default_rng(seed).integers(2**32, size=size, dtype=np.uint32) | 1
        )

    def _uniforms(self, elements: np.ndarray) -> np.ndarray:
        """Generate five deterministic uniform values in (0, 1) per (sample, element) pair."""
        bits = self._factors * elements.astype(np.uint32)
        bits ^= (elements >> 32).astype(np.uint32)
        bits >>= 9
        return (bits.view(np.int32).astype(np.float32) + 0.5) * np.float32(2**-23)

    def samples(self, elements: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Compute a set's signature. Each sample hashes an element and its quantized weight."""
        sample_idx = np.arange(self._factors.shape[1])
        min_log_a = np.full(len(sample_idx), np.inf)
        samples = np.zeros(len(sample_idx), np.uint64)
        for start in range(0, len(elements), _ELEMENTS_PER_BATCH):
            batch = slice(start, start + _ELEMENTS_PER_BATCH)
            u = self._uniforms(elements[batch])
            r = -np.log(u[0] * u[1])
            c = -np.log(u[2] * u[3])
            beta = u[4]
            t = np.floor(np.log(weights[batch]) / r + beta)
            log_a = np.log(c) - r * (t - beta + 1)
            min_idx = log_a.argmin(axis=1)
            hashes = elements[batch][min_idx] + t[sample_idx, min_idx].astype(
                np.int64
            ).view(np.uint64)
            samples = np.where(log_a[sample_idx, min_idx] < min_log_a, hashes, samples)
            min_log_a = np.minimum(min_log_a, log_a[sample_idx, min_idx])
        return samples

    def bands(self, elements: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Hash each LSH band of the signature. Sets that share a band hash are candidate pairs."""
        samples = self.samples(elements, weights)
        positional_hashes = mix64(
            mix64(samples) + np.arange(len(samples), dtype=np.uint64)
        )
        return positional_hashes.reshape(self._shape).sum(axis=1).view(np.int64)


def weighted_intersections(
    elements: np.ndarray,
    weights: np.ndarray,
    other_elements: np.ndarray,
    other_weights: np.ndarray,
    offsets: np.ndarray,
) -> np.ndarray:
    """Sum the element-wise minimum weights between one set and each of several other sets.

    ``elements`` must be sorted, and all sets must be non-empty.
    """
    indices = np.minimum(np.searchsorted(elements, other_elements), len(elements) - 1)
    min_weights = np.minimum(weights[indices], other_weights) * (
        elements[indices] == other_elements
    )
    return np.add.reduceat(min_weights, offsets[:-1], dtype=np.float64)
