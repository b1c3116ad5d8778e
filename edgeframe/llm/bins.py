"""Bin packing for a bounded group of items: best-fit decreasing followed by local search."""

from bisect import bisect_left, insort

import numpy as np

_NO_ITEM = -1


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return a bin id per item, placing items longest first into the tightest bin that fits."""
    bins = np.empty(len(lengths), np.int64)
    open_bins = []
    n_bins = 0
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        idx = bisect_left(open_bins, (length, 0))
        free_space, bin_id = (
            open_bins.pop(idx) if idx < len(open_bins) else (capacity, n_bins)
        )
        bins[item], n_bins = bin_id, max(n_bins, bin_id + 1)
        if free_space > length:
            insort(open_bins, (free_space - length, bin_id))
    return bins


def swap_until_stable(
    lengths: np.ndarray, bins: np.ndarray, capacity: int
) -> np.ndarray:
    """Swap items between underfull bins until the sum of squared loads stops increasing.

    Each bin contributes up to two items, which covers moves and one-for-one and two-for-one swaps.
    Fuller bins gain load, concentrating free space in a few bins until they are empty. Each pass
    searches for swaps for all subsets at once and applies the best, using each bin at most once.
    """
    bins = bins.copy()
    while True:
        loads = np.bincount(bins, lengths).astype(np.int64)
        movable_items = np.flatnonzero(loads[bins] < capacity)
        if not len(movable_items):
            return bins
        bin_ids, sizes, items = _enumerate_swap_subsets(movable_items, lengths, bins)
        receivers, donors = _find_improving_swaps(
            bin_ids, sizes, loads[bin_ids] - sizes, capacity
        )
        if not len(receivers):
            return bins
        swapped_bins: set[int] = set()
        for receiver, donor, receiver_bin, donor_bin in np.c_[
            receivers, donors, bin_ids[receivers], bin_ids[donors]
        ].tolist():
            if receiver_bin not in swapped_bins and donor_bin not in swapped_bins:
                swapped_bins |= {receiver_bin, donor_bin}
                bins[items[receiver][items[receiver] != _NO_ITEM]] = donor_bin
                bins[items[donor][items[donor] != _NO_ITEM]] = receiver_bin


def _enumerate_swap_subsets(
    movable_items: np.ndarray, lengths: np.ndarray, bins: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the bin, size and items of subsets of up to two items, one per bin and total size."""
    open_bins = np.flatnonzero(np.bincount(bins[movable_items]))
    # Add two placeholders per bin so that its pairs also cover single items and the empty subset.
    items = np.append(movable_items, np.full(2 * len(open_bins), _NO_ITEM))
    bin_ids = np.concatenate([bins[movable_items], open_bins, open_bins])
    item_lengths = np.append(lengths, 0)[items]
    radix = 2 * item_lengths.max() + 1
    order = np.argsort(bin_ids * radix + item_lengths, kind="stable")
    keys = (bin_ids * radix + item_lengths)[order]
    # Keep at most two items per bin and length; a third adds no new subset size.
    order = order[np.append([True, True], keys[2:] != keys[:-2])]
    items = items[order]
    bin_ids = bin_ids[order]
    item_lengths = item_lengths[order]

    n_following = (
        np.searchsorted(bin_ids, bin_ids, side="right") - np.arange(len(bin_ids)) - 1
    )
    first = np.repeat(np.arange(len(bin_ids)), n_following)
    second = first + 1 + np.arange(len(first)) - np.searchsorted(first, first)
    sizes = item_lengths[first] + item_lengths[second]
    _, unique_idx = np.unique(bin_ids[first] * radix + sizes, return_index=True)
    return (
        bin_ids[first[unique_idx]],
        sizes[unique_idx],
        np.c_[items[first[unique_idx]], items[second[unique_idx]]],
    )


def _find_improving_swaps(
    bin_ids: np.ndarray, sizes: np.ndarray, base_loads: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return subset pairs whose swap increases the sum of squared loads, largest gain first.

    ``base_loads`` is the load of each subset's bin without that subset. Half the gain equals the
    size difference times the base load difference, so each subset is matched with the largest one
    that fits in its place and has a smaller base load.
    """
    keys = sizes * (capacity + 1) + base_loads
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    unique_sizes, starts = np.unique(sizes[order], return_index=True)
    # Sparse table for pruning: min_loads[k][i] is the minimum base load of 2**k sizes ending at i.
    min_loads = [base_loads[order[starts]]]
    while (span := 1 << (len(min_loads) - 1)) < len(unique_sizes):
        min_loads.append(
            np.minimum(
                min_loads[-1],
                min_loads[-1][np.maximum(np.arange(len(unique_sizes)) - span, 0)],
            )
        )

    pending, swaps = np.arange(len(sizes)), []
    idx = np.searchsorted(unique_sizes, capacity - base_loads, side="right") - 1
    while len(pending):
        for level in reversed(range(len(min_loads))):
            idx = np.where(
                min_loads[level][idx] < base_loads[pending],
                idx,
                np.maximum(idx - (1 << level), 0),
            )
        is_larger = unique_sizes[idx] > sizes[pending]
        pending, idx = pending[is_larger], idx[is_larger]
        n_candidates = (
            np.searchsorted(
                keys, unique_sizes[idx] * (capacity + 1) + base_loads[pending]
            )
            - starts[idx]
        )
        # Distribute subsets across equal-size candidates. At most one is in a subset's own bin.
        candidate, fallback = (
            order[starts[idx] + (pending + shift) % n_candidates] for shift in (0, 1)
        )
        candidate = np.where(
            bin_ids[candidate] == bin_ids[pending], fallback, candidate
        )
        is_same_bin = bin_ids[candidate] == bin_ids[pending]
        swaps.append(np.c_[pending, candidate][~is_same_bin])
        pending, idx = pending[is_same_bin], idx[is_same_bin] - 1
    receivers, donors = np.concatenate(swaps).T
    gain = (sizes[donors] - sizes[receivers]) * (
        base_loads[receivers] - base_loads[donors]
    )
    gain_order = np.argsort(-gain, kind="stable")
    return receivers[gain_order], donors[gain_order]
