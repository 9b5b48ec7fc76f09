"""Golomb-Rice coding (Golomb coding with a power-of-two divisor) for sorted integers.

Values are delta-encoded and each delta is divided by the divisor. All remainders are written in binary, followed by the
quotients in unary. Uniformly distributed values take about log2(mean delta) + 1.5 bits each.
"""

import math
import struct

import numpy as np

# Number of encoded values, followed by the bit width of each remainder.
_HEADER_FORMAT = "<IB"


def encode(values: np.ndarray) -> bytes:
    """Encode non-negative 64-bit integers sorted in ascending order. Duplicates are allowed."""
    deltas = np.diff(values, prepend=0)
    bit_width = (
        max(round(math.log2(max(deltas.mean(), 1) * math.log(2))), 0)
        if len(deltas)
        else 0
    )
    unary_ends = len(deltas) * bit_width + np.cumsum((deltas >> bit_width) + 1)
    bits = np.zeros(unary_ends.max(initial=0), np.uint8)
    remainder_bits = np.unpackbits(
        deltas.astype("<u8").view(np.uint8).reshape(-1, 8),
        axis=1,
        count=bit_width,
        bitorder="little",
    )
    bits[: remainder_bits.size] = remainder_bits.ravel()
    bits[unary_ends - 1] = 1
    return (
        struct.pack(_HEADER_FORMAT, len(deltas), bit_width)
        + np.packbits(bits).tobytes()
    )


def decode(encoded: bytes) -> np.ndarray:
    """Decode the output of ``encode`` back into the original integers."""
    count, bit_width = struct.unpack_from(_HEADER_FORMAT, encoded)
    bits = np.unpackbits(
        np.frombuffer(encoded, np.uint8, offset=struct.calcsize(_HEADER_FORMAT))
    )
    packed = np.packbits(
        bits[: count * bit_width].reshape(count, bit_width), axis=1, bitorder="little"
    )
    remainders = np.zeros((count, 8), np.uint8)
    remainders[:, : packed.shape[1]] = packed
    quotients = np.diff(np.flatnonzero(bits[count * bit_width :]), prepend=-1) - 1
    return np.cumsum(quotients << bit_width | remainders.view("<i8").ravel())
