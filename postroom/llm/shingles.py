"""Hashes of words and word shingles for whole Arrow batches, in numpy.

Words are the runs of bytes between ASCII white space, compared with A-Z in lower case. All
hashes are 64-bit: two different shingles agree with a chance of one in 2**64.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

#: Bytes of text hashed at once. Memory per task is about 100 times this, however long a text is.
SLICE_BYTES = 1 << 18
SPACES = (9, 10, 11, 12, 13, 32)
#: Odd multipliers of the hashes: the rolling base, and the two of the splitmix64 finaliser.
BASE, MIX_A, MIX_B = 0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(MIX_A)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(MIX_B)
    return x ^ (x >> np.uint64(31))


class WordHasher:
    """Hashes words by differences of one running polynomial over the text's bytes."""

    def __init__(self):
        codes = np.arange(256, dtype=np.uint64)
        codes[65:91] += np.uint64(32)
        self.codes = mixed(codes + np.uint64(1))
        self.is_space = np.isin(np.arange(256), SPACES)
        self._extend(SLICE_BYTES)

    def _extend(self, size: int) -> None:
        def powers(base: int) -> np.ndarray:
            table = np.full(size + 1, base, np.uint64)
            table[0] = 1
            return np.cumprod(table, dtype=np.uint64)

        self.up, self.down = powers(BASE), powers(pow(BASE, -1, 1 << 64))

    def _slice(self, data: np.ndarray) -> np.ndarray:
        if len(data) >= len(self.up):
            self._extend(len(data))
        inside = ~self.is_space[data]
        edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
        starts, ends = edges[::2], edges[1::2]
        running = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.codes[data] * self.up[: len(data)], out=running[1:])
        return mixed((running[ends] - running[starts]) * self.down[starts] + (ends - starts).astype(np.uint64))

    def words(self, text: bytes) -> np.ndarray:
        """The hash of every word in order. Long texts are cut at white space."""
        data, parts, at = np.frombuffer(text, np.uint8), [], 0
        while len(data) - at > SLICE_BYTES:
            cut = at + SLICE_BYTES
            while cut < len(data) and not self.is_space[data[cut]]:
                cut += 1
            parts.append(self._slice(data[at:cut]))
            at = cut
        parts.append(self._slice(data[at:]))
        return parts[0] if len(parts) == 1 else np.concatenate(parts)

    def many(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """The word hashes of each text; short texts are hashed together. Null has no words."""
        group, size = [], 0
        for text in texts:
            data = (text or "").encode("utf-8", "surrogatepass")
            if group and size + len(data) > SLICE_BYTES:
                yield from self._together(group)
                group, size = [], 0
            group.append(data)
            size += len(data) + 3
        if group:
            yield from self._together(group)

    def _together(self, texts: list[bytes]) -> Iterator[np.ndarray]:
        if len(texts) == 1:
            yield self.words(texts[0])
            return
        # A lone byte that no UTF-8 text contains marks where the next text starts.
        mark = self._slice(np.array([0xFF], np.uint8))[0]
        hashes = self.words(b" \xff ".join(texts))
        yield from (part[part != mark] for part in np.split(hashes, np.flatnonzero(hashes == mark)))


def shingle_set(words: np.ndarray, length: int) -> np.ndarray:
    """The distinct shingles of ``length`` words, sorted. Fewer words make one shingle of them
    all; no words make none."""
    if not len(words):
        return words
    span = min(length, len(words))
    found = np.full(len(words) - span + 1, span, np.uint64)
    for k in range(span):
        found = mixed(found * np.uint64(BASE) + words[k : len(words) - span + 1 + k])
    found.sort()
    return found[np.append(True, found[1:] != found[:-1])]
