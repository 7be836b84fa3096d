"""Fast byte-level BPE encoding of many texts, with the ids of the ``tokenizers`` library.

BPE merges never cross the pieces that the tokenizer's split pattern cuts a text into, and most
pieces recur. So the pieces of a batch are found and hashed with numpy, each distinct one is
encoded once, and its ids are looked up for all others. Texts with characters beyond Latin letters,
or with the text of a special token, go to ``tokenizers`` whole.
"""

from __future__ import annotations

import base64
import os
import re
import unicodedata

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from linkrank.llm.words import codes, hashes

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = "<|endoftext|>"
LATIN = 0x250
CHUNK = 1 << 20  # characters handled at once
CACHE = 1_000_000  # distinct pieces remembered between batches

_SPACE, _LETTER, _NUMBER, _OTHER = range(4)
_KINDS = np.array(
    [
        _SPACE
        if code in (9, 10, 11, 12, 13, 32, 0x85, 0xA0)
        else {"L": _LETTER, "N": _NUMBER}.get(unicodedata.category(chr(code))[0], _OTHER)
        for code in range(LATIN)
    ],
    np.uint8,
)
_CODES = codes(LATIN)
_BEYOND = re.compile(f"[^\\x00-{chr(LATIN - 1)}]")
_CUT = re.compile(r"(?<=\S) ")  # always between two pieces


def split_points(symbols: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Where the pieces of the split pattern begin, for several texts laid end to end."""
    size = len(symbols)
    kinds = _KINDS[symbols]
    starts = np.ones(size + 1, bool)
    starts[1:size] = kinds[1:] != kinds[:-1]
    opens = np.zeros(size + 1, bool)
    opens[edges] = True
    starts |= opens
    # The last white space before other text stands alone; a plain space joins what follows.
    after = np.flatnonzero((kinds[1:] != _SPACE) & (kinds[:-1] == _SPACE) & ~opens[1:size]) + 1
    starts[after - 1] = True
    starts[after[symbols[after - 1] == 32]] = False
    # English contractions are cut after 's 't 'm 'd 're 've 'll.
    for at in np.flatnonzero((symbols == 39) & starts[:size]):
        text = symbols[at + 1 : at + 3].tobytes().decode("utf-32-le")
        length = 1 if text[:1] in ("s", "t", "m", "d") and text else 2 if text in ("re", "ve", "ll") else 0
        if length and not opens[at + 1 : at + 1 + length].any():
            starts[at + 1 : at + 1 + length] = False
            starts[at + 1 + length] = True
    return np.flatnonzero(starts[:size])


class Encoder:
    """Encodes with ``byte_bpe_50k`` from a folder of tokenizer files (default: TOKENIZER_DIR)."""

    def __init__(self, folder: str | None = None):
        folder = folder or os.environ["TOKENIZER_DIR"]
        self.whole = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.pieces = tiktoken.Encoding("pieces", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.at = np.zeros(0, np.int64)
        self.length = np.zeros(0, np.int64)
        self.pool = np.zeros(0, np.uint16)

    def _learn(self, new: np.ndarray, texts: list[str]) -> None:
        """Encode pieces that are not known yet; ``new`` holds their hashes in ascending order."""
        found = [self.pieces.encode_ordinary(text) for text in texts]
        length = np.fromiter(map(len, found), np.int64, len(found))
        at = len(self.pool) + np.cumsum(length) - length
        self.pool = np.concatenate([self.pool, np.array([i for ids in found for i in ids], np.uint16)])
        place = np.searchsorted(self.known, new)
        self.known = np.insert(self.known, place, new)
        self.at = np.insert(self.at, place, at)
        self.length = np.insert(self.length, place, length)

    def _latin(self, texts: list[str], with_ids: bool) -> tuple[np.ndarray, np.ndarray | None]:
        joined = "".join(texts)
        edges = np.concatenate([[0], np.cumsum([len(text) for text in texts])]).astype(np.int64)
        if not joined:
            return np.zeros(len(texts), np.int64), np.zeros(0, np.uint32)
        symbols = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        starts = split_points(symbols, edges)
        ends = np.append(starts[1:], len(symbols))
        distinct, first, which = np.unique(
            hashes(symbols, _CODES, starts, ends), return_index=True, return_inverse=True
        )
        if len(self.known) > CACHE:
            self._forget()
        new = ~np.isin(distinct, self.known, assume_unique=True)
        self._learn(distinct[new], [joined[starts[i] : ends[i]] for i in first[new]])
        place = np.searchsorted(self.known, distinct)[which]
        length = self.length[place]
        total = np.concatenate([[0], np.cumsum(length)])
        lengths = np.diff(total[np.searchsorted(starts, edges)])
        if not with_ids:
            return lengths, None
        inner = np.arange(total[-1]) - np.repeat(total[:-1], length)
        return lengths, self.pool[np.repeat(self.at[place], length) + inner].astype(np.uint32)

    def encode(self, texts: list[str], with_ids: bool = True):
        """Yield, for each text in turn, its ids as an array (or only their number)."""
        waiting: list[str] = []
        owners: list[int] = []  # pieces of one text share their owner
        size = 0

        def flush():
            lengths, ids = self._latin(waiting, with_ids)
            edge = np.concatenate([[0], np.cumsum(lengths)])
            cuts = np.flatnonzero(np.diff(owners, prepend=-1, append=-1))
            for low, high in zip(cuts[:-1], cuts[1:], strict=True):
                yield ids[edge[low] : edge[high]] if with_ids else int(edge[high] - edge[low])

        for number, text in enumerate(texts):
            if SPECIAL in text or not text.isascii() and _BEYOND.search(text):
                if waiting:
                    yield from flush()
                    waiting, owners, size = [], [], 0
                ids = self.whole.encode(text, add_special_tokens=False).ids
                yield np.array(ids, np.uint32) if with_ids else len(ids)
                continue
            if waiting and size + len(text) > CHUNK:
                yield from flush()
                waiting, owners, size = [], [], 0
            start = 0
            while cut := _CUT.search(text, start + CHUNK):
                waiting.append(text[start : cut.start()])
                owners.append(number)
                start = cut.start()
            waiting.append(text[start:])
            owners.append(number)
            size += len(text)
        if waiting:
            yield from flush()
