"""Exact pairwise set intersection sizes, computed as products of indicator matrices."""

from collections.abc import Iterator

import numpy as np

from gaugeline.llm.ragged import Ragged, find_sorted, run_start_mask

# Caps a dense block at 16 MiB and keeps the sums within a block exact in float32.
CELLS_PER_BLOCK = 1 << 22


def presence_blocks(
    indices: Ragged, num_columns: int, block_width: int
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield the indicator matrix of ``indices`` in blocks of ``block_width`` columns, ignoring out-of-range indices."""
    row_indices = indices.owners()
    for start in range(0, num_columns, block_width):
        end = min(start + block_width, num_columns)
        in_block = (indices.values >= start) & (indices.values < end)
        block = np.zeros((len(indices), end - start), np.float32)
        block[row_indices[in_block], indices.values[in_block] - start] = 1
        yield slice(start, end), block


def intersection_sizes(left: Ragged, right: Ragged | None = None) -> np.ndarray:
    """Return the intersection size of each set in ``left`` with each set in ``right`` (default: ``left``)."""
    left_sorted = np.sort(left.values)
    if right is None:
        duplicates = left_sorted[~run_start_mask(left_sorted)]
        shared = duplicates[run_start_mask(duplicates)]
    else:
        right_sorted = np.sort(right.values)
        shared = np.intersect1d(
            left_sorted[run_start_mask(left_sorted)],
            right_sorted[run_start_mask(right_sorted)],
            assume_unique=True,
        )
    sides = [left] if right is None else [left, right]
    block_width = max(1, CELLS_PER_BLOCK // max(1, *map(len, sides)))
    column_indices = [
        Ragged(find_sorted(shared, side.values), side.offsets) for side in sides
    ]
    sizes = np.zeros((len(left), len(sides[-1])), np.int32)
    for blocks in zip(
        *(presence_blocks(side, len(shared), block_width) for side in column_indices)
    ):
        sizes += (blocks[0][1] @ blocks[-1][1].T).astype(np.int32)
    if right is None:
        np.fill_diagonal(sizes, left.lengths)
    return sizes
