"""Word-level suffix arrays over a batch of texts, as encoded by `Words.terminated`."""

import numpy as np

# Maximum number of symbols compared in one vectorized step.
_COMPARISONS_PER_BATCH = 1_000_000


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start offset of each suffix in sorted order. The last symbol must be unique.

    Uses prefix doubling, re-sorting only suffixes that are still tied (Larsson and Sadakane,
    "Faster suffix sorting", 2007). The first pass packs as many symbols as fit into one sort key.
    """
    size = len(symbols)
    bits = int(symbols.max(initial=1)).bit_length()
    depth = 63 // bits
    padded = np.pad(symbols, (0, depth))
    keys = np.zeros(size, np.int64)
    for offset in range(depth):
        keys = keys << bits | padded[offset : offset + size]

    suffix_array = np.arange(size)
    tied = np.arange(size)
    rank = np.empty(size, np.int64)
    while len(tied):
        sort_idx = np.argsort(keys)
        suffixes = suffix_array[tied][sort_idx]
        keys = keys[sort_idx]
        suffix_array[tied] = suffixes
        is_group_start = np.append(True, keys[1:] != keys[:-1])
        rank[suffixes] = np.maximum.accumulate(tied * is_group_start)
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        tied, suffixes = tied[is_tied], suffixes[is_tied]
        keys = rank[suffixes] * size + rank[suffixes + depth]
        depth *= 2
    return suffix_array


def common_prefix_lengths(
    left: np.ndarray,
    left_starts: np.ndarray,
    right: np.ndarray,
    right_starts: np.ndarray,
    enough: float = np.inf,
) -> np.ndarray:
    """Return the common prefix length for each pair of start offsets.

    Each pair must differ before either array ends. Counting may stop early on reaching `enough`.
    """
    lengths = np.zeros(len(left_starts), np.int64)
    active = np.arange(len(left_starts))
    width = 1
    while len(active) and lengths[active[0]] < enough:
        width = max(1, min(width, _COMPARISONS_PER_BATCH // len(active)))
        offsets = lengths[active, None] + np.arange(width)
        left_symbols = left.take(left_starts[active, None] + offsets, mode="clip")
        equal = left_symbols == right.take(
            right_starts[active, None] + offsets, mode="clip"
        )
        all_equal = equal.all(axis=1)
        lengths[active] += np.where(all_equal, width, equal.argmin(axis=1))
        active, width = active[all_equal], 2 * width
    return lengths


def build_lcp_array(symbols: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return each sorted suffix's common prefix length with its predecessor, or 0 for the first.

    If two adjacent suffixes are preceded by the same symbol, their match ends at the same position
    as that of the longer suffixes, so only the remaining pairs are compared
    (Kärkkäinen, Manzini and Puglisi, "Permuted LCP array", 2009).
    """
    prev, curr = suffix_array[:-1], suffix_array[1:]
    irreducible = symbols[prev - 1] != symbols[curr - 1]
    match_end = np.arange(len(symbols))
    match_end[curr[irreducible]] += common_prefix_lengths(
        symbols, prev[irreducible], symbols, curr[irreducible]
    )
    return np.maximum.accumulate(match_end)[suffix_array] - suffix_array


def search_suffix_array(
    symbols: np.ndarray,
    suffix_array: np.ndarray,
    patterns: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    after_matches: bool = False,
) -> np.ndarray:
    """Binary-search the suffix array for many slices of `patterns` at once.

    Returns each slice's lower bound: the first rank whose suffix starts with it or sorts after it.
    With `after_matches`, returns the upper bound: the first rank past all matching suffixes.
    """
    low = np.zeros(len(starts), np.int64)
    high = np.full(len(starts), len(suffix_array))
    while len(active := np.flatnonzero(low < high)):
        middle = (low[active] + high[active]) // 2
        suffix_pos = suffix_array[middle]
        pattern_pos = starts[active]
        lcp = common_prefix_lengths(
            symbols, suffix_pos, patterns, pattern_pos, enough=lengths.max()
        )
        is_less = symbols[suffix_pos + lcp] < patterns[pattern_pos + lcp]
        go_right = np.where(lcp >= lengths[active], after_matches, is_less)
        low[active[go_right]], high[active[~go_right]] = (
            middle[go_right] + 1,
            middle[~go_right],
        )
    return low
