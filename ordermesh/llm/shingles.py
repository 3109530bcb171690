"""Sets of word shingles as 64-bit hashes that every task computes alike."""

from __future__ import annotations

from itertools import chain

import numpy as np
import xxhash

from ordermesh.llm.byte_bpe import spread

#: Words in a shingle.
SIZE = 5
_STEP, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    x = (x ^ (x >> np.uint64(31))) * _MIX
    return x ^ (x >> np.uint64(29))


def shingle_runs(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every shingle's hash in order of the texts, the number of shingles of each text, and of words.

    Words are what blanks separate, with A-Z in lower case. A text with fewer words than a shingle
    has its whole sequence as one; a text without words has none.
    """
    words = [t.encode().lower().split() if t else [] for t in texts]
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    seen: dict[bytes, int] = {}
    codes = np.fromiter((seen.setdefault(w, len(seen)) for w in chain.from_iterable(words)), np.int64, int(sizes.sum()))
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, seen), np.uint64, len(seen))[codes]
    counts = np.where(sizes >= SIZE, sizes - SIZE + 1, np.minimum(sizes, 1))
    starts = np.cumsum(sizes) - sizes
    at = spread(starts, counts)
    value = np.zeros(len(at), np.uint64)
    long = np.repeat(sizes >= SIZE, counts)
    for k in range(SIZE):
        value[long] = (value[long] + hashes[at[long] + k]) * _STEP
    for i in np.flatnonzero((sizes > 0) & (sizes < SIZE)):
        short = int(sizes[i])
        for h in hashes[starts[i]:starts[i] + sizes[i]].tolist():
            short = (short + h) * int(_STEP) % 2**64
        value[np.cumsum(counts)[i] - 1] = short
    return mixed(value), counts, sizes


def shingle_sets(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text, rising, in one array, and their numbers."""
    values, counts, _ = shingle_runs(texts)
    owner = np.repeat(np.arange(len(counts)), counts)
    order = np.lexsort((values, owner))
    values, owner = values[order], owner[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    return values[new], np.bincount(owner[new], minlength=len(counts))
