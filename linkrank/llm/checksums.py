"""CRC-32 of word runs in whole Arrow batches of text, computed with numpy.

A checksum is linear in the bytes it covers, so every byte adds a term that depends only on its value
and on how many bytes follow. Words are summed up that way, and the checksum of words joined by single
spaces follows from those of the words, whatever stands between them in the text.
"""

from __future__ import annotations

import zlib

import numpy as np

LONGEST = 256  # bytes that one table lookup can shift a checksum by
POLYNOMIAL = 0xEDB88320  # of CRC-32, bits reversed


def _after_zeros() -> np.ndarray:
    """[n, k, b]: the register that held ``b`` in its byte ``k``, after n more zero bytes."""
    feed = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        feed = np.where(feed & 1, (feed >> 1) ^ np.uint32(POLYNOMIAL), feed >> 1)
    state = np.arange(256, dtype=np.uint32) << (8 * np.arange(4, dtype=np.uint32))[:, None]
    steps = [state]
    for _ in range(LONGEST):
        state = feed[state & 255] ^ (state >> 8)
        steps.append(state)
    return np.array(steps)


_SHIFT = _after_zeros()
_OF_BYTE = np.ascontiguousarray(_SHIFT[1:, 0])  # [bytes that follow, value]


def followed(checksum: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The part of a longer text's checksum that comes from its start, ``length`` bytes before its end."""
    if len(length) and length.max() > LONGEST:
        checksum, length = checksum.copy(), length.copy()
        while len(far := np.flatnonzero(length > LONGEST)):
            checksum[far] = followed(checksum[far], np.full(len(far), LONGEST))
            length[far] -= LONGEST
    return (
        _SHIFT[length, 0, checksum & 255]
        ^ _SHIFT[length, 1, (checksum >> 8) & 255]
        ^ _SHIFT[length, 2, (checksum >> 16) & 255]
        ^ _SHIFT[length, 3, checksum >> 24]
    )


def of_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of the bytes ``data[start:end]`` of every word; words don't overlap."""
    if not len(starts):
        return np.zeros(0, np.uint32)
    length = ends - starts
    edge = np.concatenate([[0], np.cumsum(length)])
    inner = np.arange(edge[-1])
    at = inner + np.repeat(starts - edge[:-1], length)
    rest = np.minimum(np.repeat(edge[1:], length) - inner - 1, LONGEST - 1)
    total = np.bitwise_xor.reduceat(_OF_BYTE[rest, data[at]], edge[:-1])
    ones = np.full(len(starts), 0xFFFFFFFF, np.uint32)
    out = total ^ followed(ones, length) ^ ones
    for word in np.flatnonzero(length > LONGEST):
        out[word] = zlib.crc32(data[starts[word] : ends[word]].tobytes())
    return out


def joined(before: np.ndarray, word: np.ndarray, length: np.ndarray) -> np.ndarray:
    """CRC-32 of a text, a space and a word, from the checksums of both and the word's length."""
    space = np.full(len(word), zlib.crc32(b" "), np.uint32)
    return followed(before, length + 1) ^ followed(space, length) ^ word
