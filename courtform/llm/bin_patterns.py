"""Bin packing on a histogram of sizes: Martello-Toth dominance reduction, then best fit decreasing.

Items of the same size are interchangeable, so a packing is a list of *patterns*, each with the number of bins that use
it. Time and memory depend only on the bin capacity, not on the number of items.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass


@dataclass(frozen=True)
class BinPattern:
    """A layout shared by ``bins`` identical bins. ``contents`` lists each bin's ``(size, repeats)`` pairs in order."""

    contents: tuple[tuple[int, int], ...]
    bins: int


def pack_histogram(counts: Mapping[int, int], capacity: int) -> list[BinPattern]:
    """Pack ``counts[size]`` items of each size from 1 to ``capacity`` and return the bin patterns."""
    fixed_patterns, remaining = reduce_by_dominance(counts, capacity)
    return fixed_patterns + best_fit_decreasing(remaining, capacity)


def reduce_by_dominance(
    counts: Mapping[int, int], capacity: int
) -> tuple[list[BinPattern], dict[int, int]]:
    """Fix bins of up to three items that belong to some optimal packing. Return them and the remaining item counts.

    A set dominates if the items of any other set with the same leading item fit into the space of its own items.
    Removing items only removes alternatives, so a dominating set is repeated until one of its sizes runs out.
    """
    remaining, patterns = +Counter(counts), []
    while True:
        previous_count = len(patterns)
        items = _expand_capped_counts(remaining)
        for size in sorted(remaining, reverse=True):
            while remaining[size]:
                index = bisect_left(items, size)
                partners = _find_dominant_partners(
                    items[:index] + items[index + 1 :], capacity - size
                )
                if partners is None:
                    break
                contents = Counter([size, *partners])
                num_bins = min(
                    remaining[item_size] // repeats
                    for item_size, repeats in contents.items()
                )
                patterns.append(
                    BinPattern(tuple(sorted(contents.items(), reverse=True)), num_bins)
                )
                remaining -= Counter(
                    {
                        item_size: num_bins * repeats
                        for item_size, repeats in contents.items()
                    }
                )
                items = _expand_capped_counts(remaining)
        if len(patterns) == previous_count:
            return patterns, dict(remaining)


def _expand_capped_counts(counts: Mapping[int, int]) -> list[int]:
    """List items in ascending order, at most four per size: checks only need a leading item and three partners."""
    return [size for size in sorted(counts) for _ in range(min(counts[size], 4))]


def _find_dominant_partners(candidates: list[int], free_space: int) -> list[int] | None:
    """Return the items from the ascending ``candidates`` that provably fill ``free_space`` best, or None if unknown."""
    fitting = candidates[: bisect_right(candidates, free_space)]
    if (
        len(fitting) < 2
        or fitting[-1] == free_space
        or fitting[0] + fitting[1] > free_space
    ):
        return fitting[-1:]
    if len(fitting) > 2 and sum(fitting[:3]) <= free_space:
        return None
    largest = fitting[-1]
    if largest >= _max_pair_sum(fitting, free_space):
        return [largest]
    num_compatible = bisect_right(fitting, free_space - largest, hi=len(fitting) - 1)
    next_larger = fitting[num_compatible : num_compatible + 2]
    if num_compatible and (len(next_larger) < 2 or sum(next_larger) > free_space):
        return [largest, fitting[num_compatible - 1]]
    return None


def _max_pair_sum(items: list[int], limit: int) -> int:
    low, high, best_sum = 0, len(items) - 1, 0
    while low < high and best_sum < limit:
        if items[low] + items[high] > limit:
            high -= 1
        else:
            best_sum = max(best_sum, items[low] + items[high])
            low += 1
    return best_sum


def best_fit_decreasing(counts: Mapping[int, int], capacity: int) -> list[BinPattern]:
    """Place each item, largest first, in the fullest bin it fits in. Identical bins are filled in one step."""
    open_bins: list[tuple[int, tuple, int]] = []
    for size in sorted(counts, reverse=True):
        remaining = counts[size]
        while remaining:
            index = bisect_left(open_bins, (size,))
            free_space, contents, num_bins = (
                open_bins.pop(index)
                if index < len(open_bins)
                else (capacity, (), remaining)
            )
            repeats = min(free_space // size, remaining)
            num_filled = min(num_bins, remaining // repeats)
            insort(
                open_bins,
                (free_space - repeats * size, (*contents, (size, repeats)), num_filled),
            )
            if contents and num_filled < num_bins:
                insort(open_bins, (free_space, contents, num_bins - num_filled))
            remaining -= num_filled * repeats
    return [BinPattern(contents, num_bins) for _, contents, num_bins in open_bins]
