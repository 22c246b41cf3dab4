"""Sort and compare one bucket of byte strings within a single task."""

from collections.abc import Sequence

import numpy as np

from plantstack.llm.batches import segment_indices


class ByteStrings:
    """Byte strings stored as the rows of a zero-padded matrix."""

    def __init__(self, strings: Sequence[bytes]):
        self.lengths = np.array([len(string) for string in strings], np.int64)
        # Pad to whole 8-byte keys and append the length, so a string sorts before itself with trailing zero bytes.
        width = (self.lengths.max(initial=0) + 7) // 8 * 8 + 8
        self.matrix = (
            np.array(strings, f"S{width}").view(np.uint8).reshape(len(strings), width)
        )
        self.keys = self.matrix.view(">u8")
        self.keys[:, -1] = self.lengths

    def common_prefix(self, left_idx: np.ndarray, right_idx: np.ndarray) -> np.ndarray:
        """Return the longest common prefix length, in bytes, of each pair of strings at `left_idx` and `right_idx`."""
        mismatches = self.matrix[left_idx] != self.matrix[right_idx]
        mismatches[:, -1] = True
        return np.minimum(
            mismatches.argmax(axis=1),
            np.minimum(self.lengths[left_idx], self.lengths[right_idx]),
        )

    def sorted_order(self) -> np.ndarray:
        """Return the indices that sort the strings in byte order, by multikey quicksort (Bentley and Sedgewick, 1997).

        A segment of strings that share their first `depth` keys is partitioned three ways on the next key, and only the
        middle partition advances to the following key. All active segments are partitioned in one vectorized step.
        """
        order = np.arange(len(self.lengths))
        rng = np.random.default_rng(0)
        starts = np.array([0])
        sizes = np.array([len(order)])
        depths = np.array([0])
        while (is_active := (sizes > 1) & (depths < self.keys.shape[1])).any():
            starts = starts[is_active]
            sizes = sizes[is_active]
            depths = depths[is_active]
            segment, offset = segment_indices(sizes)
            positions = starts[segment] + offset
            keys = self.keys[order[positions], depths[segment]]
            pivot = self.keys[order[starts + rng.integers(sizes)], depths][segment]
            partition = 3 * segment + (keys >= pivot) + (keys > pivot)
            order[positions] = order[positions[np.argsort(partition, kind="stable")]]

            partition_sizes = np.bincount(partition, minlength=3 * len(sizes)).reshape(
                -1, 3
            )
            starts = (
                starts[:, None] + partition_sizes.cumsum(axis=1) - partition_sizes
            ).ravel()
            sizes = partition_sizes.ravel()
            depths = (depths[:, None] + [0, 1, 0]).ravel()
        return order
