"""A blocked Bloom filter (Putze et al. 2007) over 64-bit hashes.

All bits of a key lie in one 64-bit block, so a probe costs one memory access. Independently built
filters merge by OR-ing their blocks. At 12 bits per key, the false positive rate is about 1%.
"""

from math import ceil

import numpy as np

BLOCK_BYTES = 8

_BITS_PER_MASK = 5


def required_blocks(keys: int, bits_per_key: float) -> int:
    """Return the number of blocks needed to allocate ``bits_per_key`` bits to each key."""
    return max(1, ceil(keys * bits_per_key / (8 * BLOCK_BYTES)))


def bucket_index(hashes: np.ndarray, num_buckets: int | np.ndarray) -> np.ndarray:
    """Map each hash to one of ``num_buckets`` equal ranges using its upper 32 bits."""
    return (((hashes >> 32) * num_buckets) >> 32).view(np.int64)


def bit_masks(hashes: np.ndarray) -> np.ndarray:
    """Return the bit mask that each hash sets in its block, derived from its lower 32 bits."""
    mask = np.zeros(len(hashes), np.uint64)
    for shift in range(0, 6 * _BITS_PER_MASK, 6):
        mask |= np.uint64(1) << ((hashes >> shift) & 63)
    return mask


def insert(blocks: np.ndarray, hashes: np.ndarray) -> None:
    """Add hashes to a filter in place."""
    np.bitwise_or.at(blocks, bucket_index(hashes, len(blocks)), bit_masks(hashes))


def has_mask_bits(selected_blocks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Check whether all mask bits of each hash are set in the corresponding block."""
    mask = bit_masks(hashes)
    return selected_blocks & mask == mask


def may_contain(blocks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Test each hash for membership. False positives are possible; false negatives are not."""
    return has_mask_bits(blocks[bucket_index(hashes, len(blocks))], hashes)
