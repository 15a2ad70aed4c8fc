"""Byte-plane and bit-plane compression for blocks of token ids.

A plane holds the same byte or bit position of every id. Frequent tokens have small ids, so the
high planes compress far better than the raw ids. Planes above the largest id are omitted.
"""

from collections.abc import Sequence

import numpy as np
import zstandard

from tallyhouse.llm.tokens.units import ID_DTYPE

PLANE_BITS = (1, 8)


def compress(ids: np.ndarray, plane_bits: int) -> list[bytes]:
    """Compress ids into one checksummed zstandard frame per plane, least significant first."""
    compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
    frames = []
    for shift in range(0, int(ids.max(initial=0)).bit_length(), plane_bits):
        plane = (ids >> shift).astype(np.uint8)
        frames.append(
            compressor.compress(np.packbits(plane & 1) if plane_bits == 1 else plane)
        )
    return frames


def decompress(frames: Sequence[bytes], num_ids: int, plane_bits: int) -> np.ndarray:
    """Restore the `num_ids` token ids from frames produced by `compress`."""
    ids = np.zeros(num_ids, ID_DTYPE)
    for plane_idx, frame in enumerate(frames):
        plane = np.frombuffer(zstandard.decompress(frame), np.uint8)
        if plane_bits == 1:
            plane = np.unpackbits(plane, count=num_ids)
        ids |= plane.astype(ID_DTYPE) << plane_idx * plane_bits
    return ids
