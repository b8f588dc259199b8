"""Variable-length lists backed by flat NumPy arrays, with conversion to and from Arrow."""

from collections.abc import Iterator
from typing import Self

import numpy as np
import pyarrow as pa


class Ragged:
    """List ``i`` is ``values[offsets[i]:offsets[i + 1]]``. The offsets start at 0 and cover all values."""

    def __init__(self, values: np.ndarray, offsets: np.ndarray):
        self.values = values
        self.offsets = offsets

    @classmethod
    def from_lengths(cls, values: np.ndarray, lengths: np.ndarray | list[int]) -> Self:
        return cls(values, lengths_to_offsets(lengths))

    @classmethod
    def from_arrays(cls, arrays: list[np.ndarray]) -> Self:
        return cls.from_lengths(
            np.concatenate(arrays), [len(array) for array in arrays]
        )

    @classmethod
    def from_lists(cls, lists: pa.ListArray) -> Self:
        offsets = lists.offsets.to_numpy()
        return cls(lists.flatten().to_numpy(), offsets - offsets[0])

    @classmethod
    def from_binary(cls, strings: pa.Array, dtype: str = "u1") -> Self:
        """View an Arrow string or binary array as lists of ``dtype``. The array must not contain nulls."""
        strings = strings.cast(pa.large_binary())
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            strings.offset : strings.offset + len(strings) + 1
        ]
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        bounds = self.offsets.tolist()
        return (self.values[start:end] for start, end in zip(bounds, bounds[1:]))

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of each value's parent list."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def sums(self) -> np.ndarray:
        """Sum each list independently, so other lists cannot affect its floating-point rounding."""
        sums = np.zeros(len(self), np.result_type(self.values.dtype, np.int64))
        non_empty = self.lengths > 0
        sums[non_empty] = np.add.reduceat(
            self.values, self.offsets[:-1][non_empty], dtype=sums.dtype
        )
        return sums

    def where(self, mask: np.ndarray) -> Self:
        indices = np.flatnonzero(mask)
        return type(self)(self.values[indices], np.searchsorted(indices, self.offsets))

    def distinct(self) -> Self:
        """Return a copy with each list deduplicated and sorted in ascending order."""
        sorted_lists = type(self)(self.values.copy(), self.offsets)
        for values in sorted_lists:
            values.sort()
        mask = run_start_mask(sorted_lists.values)
        mask[self.offsets[:-1][self.lengths > 0]] = True
        return sorted_lists.where(mask)

    def joined(self, group_offsets: np.ndarray) -> Self:
        """Concatenate the lists in each range ``group_offsets[i]:group_offsets[i + 1]``."""
        return type(self)(self.values, self.offsets[group_offsets])

    def to_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.Array:
        """Return an Arrow binary array with the raw bytes of each list."""
        offsets = pa.py_buffer(self.offsets.astype(np.int64) * self.values.itemsize)
        data = pa.py_buffer(np.ascontiguousarray(self.values))
        return pa.Array.from_buffers(
            pa.large_binary(), len(self), [None, offsets, data]
        ).cast(pa.binary())


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ragged_arange(lengths: np.ndarray) -> Ragged:
    """Return the list 0, 1, ..., n - 1 for each length n."""
    offsets = lengths_to_offsets(lengths)
    return Ragged(np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths), offsets)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def find_sorted(keys: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in ``keys`` (sorted ascending), or ``len(keys)`` if it is missing."""
    indices = np.searchsorted(keys, targets)
    if len(keys):
        indices[keys[np.minimum(indices, len(keys) - 1)] != targets] = len(keys)
    return indices
