"""CRC-32 of many spans of one byte buffer at once, with numpy.

The checksum is linear: each byte contributes a value that depends only on the byte and its distance from
the end of its span, and the length adds a constant. Contributions come from a table of bytes by distance
and are joined with exclusive or. Spans longer than the table are cut into blocks, and neighbouring blocks
are folded together until one is left.
"""

from __future__ import annotations

import zlib

import numpy as np

BLOCK = 64  # distances in the table, and bytes in a block
AT_ONCE = 1 << 20  # bytes of spans in the working arrays, but for a longer single span
POLYNOMIAL = 0xEDB88320


def _byte_table() -> np.ndarray:
    """What a last byte contributes."""
    values = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        values = (values >> np.uint32(1)) ^ np.where(values & np.uint32(1), np.uint32(POLYNOMIAL), np.uint32(0))
    return values


def _position_table() -> np.ndarray:
    """What a byte contributes, by its distance from the end: one more step for each byte after it."""
    rows = [_byte_table()]
    for _ in range(BLOCK - 1):
        rows.append((rows[-1] >> np.uint32(8)) ^ rows[0][rows[-1] & np.uint32(255)])
    return np.stack(rows)


def _apply(shift: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Moves contributions away from the end by the distance for which ``shift`` was made."""
    out = np.zeros_like(values)
    for byte in range(4):
        out ^= shift[byte][(values >> np.uint32(8 * byte)) & np.uint32(255)]
    return out


def _block_shift() -> np.ndarray:
    """The shift by one block, as a table for each byte of a contribution."""
    values = np.arange(256, dtype=np.uint32) << (np.arange(4, dtype=np.uint32) * np.uint32(8))[:, None]
    for _ in range(BLOCK):
        values = (values >> np.uint32(8)) ^ _POSITIONS[0][values & np.uint32(255)]
    return values


_POSITIONS = _position_table()
_SHIFT = _block_shift()


def _lengths_alone(lengths: np.ndarray) -> np.ndarray:
    """The constant of each length: the checksum of as many zero bytes."""
    distinct, place = np.unique(lengths, return_inverse=True)
    found, crc, done = [], 0, 0
    for n in distinct.tolist():
        crc, done = zlib.crc32(bytes(n - done), crc), n
        found.append(crc)
    return np.array(found, np.uint32)[place]


def checksums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The CRC-32 of ``data[start:end]`` for each span; spans may overlap and must hold a byte or more."""
    out = np.zeros(len(starts), np.uint32)
    total = np.cumsum(ends - starts)
    a = 0
    while a < len(starts):
        done = total[a - 1] if a else 0
        b = max(a + 1, int(np.searchsorted(total, done + AT_ONCE, "right")))
        out[a:b] = _checksums(data, starts[a:b], ends[a:b])
        a = b
    return out


def _checksums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths  # where each span begins among the bytes of all spans
    span = np.repeat(np.arange(len(lengths)), lengths)
    place = np.arange(len(span)) - first[span]
    to_end = lengths[span] - 1 - place
    parts = _POSITIONS[to_end % BLOCK, data[starts[span] + place]]

    # Number of blocks in each span, the first of which may be shorter.
    counts = -(-lengths // BLOCK)
    begins = (place == 0) | (to_end % BLOCK == BLOCK - 1)
    values = np.bitwise_xor.reduceat(parts, np.flatnonzero(begins))
    shift = _SHIFT
    while len(values) > len(lengths):
        # Blocks are paired from the end; the earlier one of each pair moves by the later one's length.
        owner = np.repeat(np.arange(len(counts)), counts)
        from_end = (np.cumsum(counts) - 1)[owner] - np.arange(len(values))
        earlier = from_end % 2 == 1
        values[earlier] = _apply(shift, values[earlier])
        heads = earlier | (from_end == (counts - 1)[owner])
        values = np.bitwise_xor.reduceat(values, np.flatnonzero(heads))
        counts = (counts + 1) // 2
        shift = np.stack([_apply(shift, row) for row in shift])
    return values ^ _lengths_alone(lengths)
