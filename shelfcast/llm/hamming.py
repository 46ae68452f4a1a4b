"""Split 64-bit fingerprints into blocks for Hamming search: close pairs must match, or nearly match, on some block."""

from itertools import combinations, pairwise

BITS = 64


def block_bounds(n_blocks: int) -> list[tuple[int, int]]:
    """Return the bit offset and width of each of ``n_blocks`` blocks of nearly equal size."""
    return [
        (low, high - low)
        for low, high in pairwise(
            BITS * block // n_blocks for block in range(n_blocks + 1)
        )
    ]


def pigeonhole_masks(n_blocks: int, max_distance: int) -> list[int]:
    """Return masks such that two fingerprints within Hamming distance ``max_distance`` match under at least one.

    At most ``max_distance`` blocks can differ, so there is one mask per combination of the remaining blocks.
    """
    masks = [((1 << width) - 1) << low for low, width in block_bounds(n_blocks)]
    return [sum(subset) for subset in combinations(masks, n_blocks - max_distance)]


def bit_flip_masks(width: int, max_flips: int) -> list[int]:
    """Return all ``width``-bit masks with at most ``max_flips`` bits set."""
    return [
        sum(1 << bit for bit in bits)
        for n in range(max_flips + 1)
        for bits in combinations(range(width), n)
    ]
