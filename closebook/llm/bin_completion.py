"""Bin packing within one shard, using the bin completion algorithm (Korf, AAAI 2002).

The branch-and-bound search fills one bin at a time around the largest remaining item, tries only undominated
completions, and prunes branches that waste too much space to beat the best packing so far (initially best-fit).
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Sequence

Bins = list[list[int]]


def complete_bins(sizes: Sequence[int], capacity: int, steps: int) -> Bins:
    """Pack items of size 1 to `capacity` into bins. The result is optimal unless the `steps` budget is exhausted."""
    items, budget = sorted(sizes), iter(range(steps))
    best_bins = best_fit_decreasing(items, capacity)
    total_size = sum(items)
    min_bins = -(-(total_size + waste_lower_bound(items, capacity)) // capacity)
    current_bins: Bins = []
    search_stack: list[Iterator[list[int]]] = []
    waste = 0
    while len(best_bins) > min_bins and next(budget, None) is not None:
        slack = (len(best_bins) - 1) * capacity - total_size - waste
        if len(search_stack) == len(current_bins):
            search_stack.append(_generate_completions(items, capacity, slack, budget))
        if items and slack >= 0 and (completion := next(search_stack[-1], None)):
            current_bins.append(completion)
            waste += capacity - sum(completion)
            for size in completion:
                del items[bisect_left(items, size)]
            if not items and len(current_bins) < len(best_bins):
                best_bins = list(current_bins)
        elif current_bins:
            search_stack.pop()
            waste -= capacity - sum(current_bins[-1])
            for size in current_bins.pop():
                insort(items, size)
        else:
            break
    return best_bins


def best_fit_decreasing(items: Sequence[int], capacity: int) -> Bins:
    """Assign each item, largest first, to the fullest bin that fits it. `items` must be sorted in ascending order."""
    bins: Bins = []
    bins_by_free_space: list[tuple[int, int]] = []
    for size in reversed(items):
        pos = bisect_left(bins_by_free_space, (size, 0))
        free_space, bin_index = (
            bins_by_free_space.pop(pos)
            if pos < len(bins_by_free_space)
            else (capacity, len(bins))
        )
        if bin_index == len(bins):
            bins.append([])
        bins[bin_index].append(size)
        insort(bins_by_free_space, (free_space - size, bin_index))
    return bins


def waste_lower_bound(items: Sequence[int], capacity: int) -> int:
    """Return the unavoidable waste in bins holding an item over half capacity, even if smaller items could be split."""
    waste = available_size = next_index = 0
    for size in reversed(items[bisect_right(items, capacity // 2) :]):
        free_space = capacity - size
        while items[next_index] <= free_space:
            available_size += items[next_index]
            next_index += 1
        waste += max(free_space - available_size, 0)
        available_size = max(available_size - free_space, 0)
    return waste


def _generate_completions(
    items: list[int], capacity: int, slack: int, budget: Iterator[int]
) -> Iterator[list[int]]:
    """Yield the undominated completions that contain the largest item and waste at most `slack`, fullest first."""
    largest = items[-1]
    residual = capacity - largest
    yield from (
        [largest, *rest]
        for rest in _generate_subsets(items, residual, residual, budget)
        if not _is_dominated(rest, 0, items)
    )
    inexact_fits = (
        _generate_subsets(items, residual - slack, residual - 1, budget)
        if slack and residual
        else ()
    )
    undominated = [
        [largest, *rest]
        for rest in inexact_fits
        if not _is_dominated(rest, residual - sum(rest), items)
    ]
    yield from sorted(undominated, key=sum, reverse=True)


def _generate_subsets(
    items: list[int], min_sum: int, max_sum: int, budget: Iterator[int]
) -> Iterator[list[int]]:
    """Yield the distinct subsets of `items[:-1]` with a sum in `[min_sum, max_sum]`, each in descending order."""
    if min_sum <= 0:
        yield []
    selected_indices = []
    total = 0
    hi = len(items) - 1
    for _ in budget:
        pos = bisect_right(items, max_sum - total, 0, hi) - 1
        if pos >= 0 and total + (pos + 1) * items[pos] >= min_sum:
            selected_indices.append(pos)
            total, hi = total + items[pos], pos
            if total >= min_sum:
                yield [items[index] for index in selected_indices]
        elif selected_indices:
            size = items[selected_indices.pop()]
            total, hi = total - size, bisect_left(items, size)
        else:
            return


def _is_dominated(selected: list[int], waste: int, items: list[int]) -> bool:
    """Check whether an excluded item could replace zero or more selected items and fill the bin at least as well."""
    selected_asc = selected[::-1]

    def has_excluded_item(min_size: int, max_size: int) -> bool:
        count = bisect_right(items, max_size, 0, len(items) - 1) - bisect_left(
            items, min_size, 0, len(items) - 1
        )
        return count > bisect_right(selected_asc, max_size) - bisect_left(
            selected_asc, min_size
        )

    if any(has_excluded_item(size + 1, size + waste) for size in {0, *selected}):
        return True
    single_sizes, multi_item_sums = set(), set()
    for size in selected:
        new_sums = {
            size + subtotal for subtotal in single_sizes | multi_item_sums
        } - multi_item_sums
        if any(has_excluded_item(total, total + waste) for total in new_sums):
            return True
        multi_item_sums |= new_sums
        single_sizes.add(size)
    return False
