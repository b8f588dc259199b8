"""Word shingling and fast similarity sketching (Dahlgaard, Knudsen and Thorup, 2017)."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gaugeline.llm.ragged import Ragged, ragged_arange
from gaugeline.llm.words import mix64, word_hashes

EMPTY_BIN = np.iinfo(np.uint64).max
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, shingle_size: int) -> Ragged:
    """Return the sorted, distinct 64-bit hashes of each text's word shingles, ignoring ASCII case.

    A text with fewer than ``shingle_size`` words forms a single shingle. A text with no words has none.
    """
    words = word_hashes(pc.ascii_lower(texts))
    shingles = ragged_arange(
        np.maximum(words.lengths - shingle_size + 1, np.minimum(words.lengths, 1))
    )
    text_indices = shingles.owners()
    starts = words.offsets[text_indices] + shingles.values
    ends = words.offsets[text_indices + 1]
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(shingle_size):
        next_hashes = mix64(hashes + words.values.take(starts + offset, mode="clip"))
        hashes = np.where(starts + offset < ends, next_hashes, hashes)
    return Ragged(hashes, shingles.offsets).distinct()


def fast_sketches(sets: Ragged, n_bins: int) -> np.ndarray:
    """Compute a sketch of ``n_bins`` values per set. The per-bin collision probability is the Jaccard similarity.

    Each round hashes every element to a bin, and each bin keeps the minimum value from the first round that
    hits it. After ``n_bins`` rounds, one extra round per bin assigns all elements to that bin, so a non-empty
    set has no empty bins. A set is dropped once its sketch is full, after about n + n_bins * log(n_bins)
    hashes. Later rounds cannot change a filled bin, so rounds are processed in batches.
    """
    sketches = np.full((len(sets), n_bins), EMPTY_BIN)
    elements, set_indices = sets.values, sets.owners()
    is_active = sets.lengths > 0
    next_round = 0
    while len(elements):
        rounds = np.arange(
            next_round,
            min(next_round + 1 + next_round // 3, 2 * n_bins),
            dtype=np.uint64,
        )[:, None]
        hashes = mix64(elements + (rounds + 1) * _GOLDEN_RATIO_64)
        bin_indices = np.where(
            rounds < n_bins, (hashes >> 32) * n_bins >> 32, rounds % n_bins
        ).view(np.int64)
        values = (rounds << 32) | (hashes & 0xFFFFFFFF)
        np.minimum.at(
            sketches.ravel(),
            (set_indices * n_bins + bin_indices).ravel(),
            values.ravel(),
        )
        next_round += len(rounds)
        is_active[is_active] = sketches[is_active].max(axis=1) == EMPTY_BIN
        keep_mask = is_active[set_indices]
        elements = elements[keep_mask]
        set_indices = set_indices[keep_mask]
    return sketches


def band_width(n_bins: int, similarity: float, max_miss_rate: float) -> int:
    """Return the largest LSH band width with a false negative rate within ``max_miss_rate`` at ``similarity``, or 1."""
    widths = range(1, n_bins + 1)
    return max(
        (
            width
            for width in widths
            if (1 - similarity**width) ** (n_bins // width) <= max_miss_rate
        ),
        default=1,
    )


def band_keys(sketches: np.ndarray, width: int) -> np.ndarray:
    """Return one LSH bucket key per sketch and band of ``width`` bins. Each band is salted independently."""
    n_bands = sketches.shape[1] // width
    salted = mix64(
        sketches[:, : n_bands * width]
        + np.arange(n_bands * width, dtype=np.uint64) * _GOLDEN_RATIO_64
    )
    return salted.reshape(len(sketches), n_bands, width).sum(axis=2).view(np.int64)
