"""Balanced multiway number partitioning by largest differencing (Karmarkar and Karp, 1982).

Each number starts as its own partial partition. The two partitions with the greatest difference
between their largest and smallest group sums are merged, pairing the largest group of one with the
smallest of the other so that their imbalances cancel. This repeats until one partition remains.
"""

from collections.abc import Sequence
from heapq import heapify, heappop, heappush

# A group's sum and the indices of its items.
Group = tuple[int, list[int]]


def partition_balanced(sizes: Sequence[int], num_groups: int) -> list[Group]:
    """Partition positive sizes into at most `num_groups` non-empty groups of near-equal sum."""
    # Each partition stores only its non-empty groups, in a min-heap ordered by sum.
    partitions = [(-size, idx, size, [(size, [idx])]) for idx, size in enumerate(sizes)]
    heapify(partitions)
    while len(partitions) > 1:
        _, partition_id, max_sum, groups = heappop(partitions)
        _, _, other_max_sum, other_groups = heappop(partitions)
        if len(groups) < len(other_groups):
            groups, other_groups = other_groups, groups
        # Each side's largest groups pair with the other's empty ones, so only the rest are merged.
        overlap = range(len(groups) + len(other_groups) - num_groups)
        left = [heappop(groups) for _ in overlap]
        right = [heappop(other_groups) for _ in overlap]
        other_groups += map(_merge_groups, left, reversed(right))
        for group in other_groups:
            heappush(groups, group)
        max_sum = max(max_sum, other_max_sum, *(total for total, _ in other_groups))
        min_sum = groups[0][0] if len(groups) == num_groups else 0
        heappush(partitions, (min_sum - max_sum, partition_id, max_sum, groups))
    return partitions[0][3] if partitions else []


def pack_windows(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack sizes into balanced windows of at most `capacity` and return each window's indices.

    The number of windows starts at the lower bound and increases until no window overflows.
    """
    if max(sizes, default=0) > capacity:
        raise ValueError(f"no window of {capacity} holds {max(sizes)}")
    num_windows = -(-sum(sizes) // capacity)
    while True:
        groups = partition_balanced(sizes, num_windows)
        overflow = sum(max(total - capacity, 0) for total, _ in groups)
        if not overflow:
            return [indices for _, indices in groups]
        num_windows += max(1, overflow // capacity, num_windows // 150)


def _merge_groups(one: Group, other: Group) -> Group:
    shorter, longer = sorted((one[1], other[1]), key=len)
    longer += shorter
    return one[0] + other[0], longer
