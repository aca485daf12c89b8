"""The little arithmetic that runs in Python inside tasks, always on input of a checked size.

The module is shipped with the tasks, so executors do not need this package installed.
"""

import sys
from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from itertools import accumulate
from math import isqrt

import numpy as np
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def label_components(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The nodes of an edge list, and for each the smallest node that it is connected to."""
    nodes, ends = np.unique(np.concatenate([left, right]), return_inverse=True)
    ends = ends.reshape(2, -1)
    root = np.arange(len(nodes))
    while ((roots := root[ends])[0] != roots[1]).any():
        np.minimum.at(root, roots.max(axis=0), roots.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
    return nodes, nodes[root]


def sigma_bounds(count: int, total: int, squares: int, sigmas: int) -> tuple[int, int]:
    """The least and the greatest integer within `sigmas` standard deviations of the mean.

    Unbounded integers keep this exact, so a value right on the limit is never lost to rounding.
    """
    reach = isqrt(sigmas**2 * (count * squares - total**2))
    return -((reach - total) // count), (total + reach) // count


def clip_histogram(
    values: Sequence[int], counts: Sequence[int], sigmas: int
) -> tuple[int, int, int]:
    """Trim ascending values until none is an outlier: the lowest and highest left, and the cuts."""
    moments = [
        list(
            accumulate(
                (count * value**power for value, count in zip(values, counts)),
                initial=0,
            )
        )
        for power in range(3)
    ]
    start, stop, cuts = 0, len(values), 0
    while True:
        low, high = sigma_bounds(
            *(sums[stop] - sums[start] for sums in moments), sigmas
        )
        if low <= values[start] and values[stop - 1] <= high:
            return values[start], values[stop - 1], cuts
        start, stop = bisect_left(values, low, start, stop), bisect_right(
            values, high, start, stop
        )
        cuts += 1
