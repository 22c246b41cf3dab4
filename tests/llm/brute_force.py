"""Brute-force connected components, computed by comparing all pairs."""

from collections.abc import Callable, Iterator, Sequence
from itertools import combinations


def connected_components(
    ids: Sequence[int | None], has_edge: Callable[[int, int], bool]
) -> Iterator[tuple[int | None, int]]:
    """Yield (minimum id in the component, degree) for each node. `has_edge` takes two indices into `ids`."""
    components = [{n} for n in range(len(ids))]
    degrees = [0] * len(ids)
    for a, b in combinations(range(len(ids)), 2):
        if has_edge(a, b):
            degrees[a] += 1
            degrees[b] += 1
            if components[a] is not components[b]:
                merged = components[a] | components[b]
                for member in merged:
                    components[member] = merged
    for component, degree in zip(components, degrees):
        yield min(
            (ids[member] for member in component if ids[member] is not None),
            default=None,
        ), degree
