"""Word-shingle sets of texts as 64-bit hashes, computed on whole batches with numpy."""

from __future__ import annotations

import numpy as np

from caresift.llm.batches import encoded

# ASCII letters to lower case, tab to carriage return as a space; all other bytes stay.
FOLD = bytes(32 if 9 <= b <= 13 else b + 32 if 65 <= b <= 90 else b for b in range(256))
CHUNK_BYTES = 4_000_000
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BYTE_CODES[32] = 0
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values so that equal inputs alone give equal outputs."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> np.ndarray:
    return np.cumprod(np.concatenate((np.ones(1, np.uint64), np.full(max(0, n - 1), _BASE))), dtype=np.uint64)


def hash_words(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every word in bytes whose words are separated by spaces and which end with one."""
    raw = np.frombuffer(data, dtype=np.uint8)
    space = np.concatenate(([True], raw == 32))
    edges = np.flatnonzero(space[1:] != space[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return starts, np.empty(0, np.uint64)
    lengths = np.diff(starts, append=len(raw))
    place = np.arange(starts[0], len(raw)) - np.repeat(starts, lengths)
    longest = int((ends - starts).max())
    terms = _BYTE_CODES[raw[starts[0]:]] * powers(longest + 1)[np.minimum(place, longest)]
    return starts, mixed(np.add.reduceat(terms, starts - starts[0]))


def word_hashes(texts: list[str]) -> list[np.ndarray]:
    """The hashes of each text's words in order; words are what white space separates, ASCII letters folded."""
    out, batch, size = [], [], 0

    def flush() -> None:
        starts, hashes = hash_words(b" ".join([*batch, b""]))
        bounds = np.searchsorted(starts, np.cumsum([len(x) + 1 for x in batch]))
        out.extend(np.split(hashes, bounds[:-1]))
        batch.clear()

    for text in texts:
        data = encoded(text).translate(FOLD)
        if len(data) > CHUNK_BYTES:  # a very long text goes through in chunks that end between words
            if batch:
                flush()
            parts = []
            while data:
                end = len(data) if len(data) <= CHUNK_BYTES else data.find(b" ", CHUNK_BYTES) + 1 or len(data)
                parts.append(hash_words(data[:end] + b" ")[1])
                data = data[end:]
            out.append(np.concatenate(parts))
            size = 0
            continue
        batch.append(data)
        size += len(data)
        if size > CHUNK_BYTES:
            flush()
            size = 0
    if batch:
        flush()
    return out


def shingle_set(words: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``width`` words; a shorter text is one run; no words, no run."""
    if not len(words):
        return words
    width = min(width, len(words))
    n = len(words) - width + 1
    total = np.full(n, np.uint64(width))
    for k in range(width):
        total = total * _BASE + words[k:k + n]
    return np.unique(mixed(total))


def shingle_sets(texts: list[str], width: int) -> list[np.ndarray]:
    return [shingle_set(words, width) for words in word_hashes(texts)]
