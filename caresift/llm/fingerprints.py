"""SimHash fingerprints of texts: 64 bits, each the majority vote of all shingles' hashes."""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from caresift.llm.batches import encoded
from caresift.llm.shingles import FOLD

BITS = 64
SEED = 42
CHUNK_SHINGLES = 250_000


def shingle_hashes(text: str, width: int) -> np.ndarray:
    """XXH64 of every run of ``width`` words, repeats included; a shorter text is one run; no words, no run."""
    words = encoded(text).translate(FOLD).split()
    if not words:
        return np.empty(0, np.uint64)
    width = min(width, len(words))
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    digest = xxhash.xxh64_intdigest
    return np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts.tolist(), ends[width - 1:].tolist())),
                       dtype=np.uint64, count=len(words) - width + 1)


def fingerprint_of(text: str | None, width: int) -> int:
    """Bit k is 1 if it is set in over half of the shingles' hashes."""
    hashes = shingle_hashes(text or "", width)
    votes = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(hashes), CHUNK_SHINGLES):
        part = hashes[at:at + CHUNK_SHINGLES].astype("<u8")
        votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, width: int = 3) -> Column:
    """The SimHash fingerprint of ``text`` as a long; 0 for a text that is null or has no words."""

    @F.pandas_udf("long")
    def sign(texts: pd.Series) -> pd.Series:
        values = np.fromiter((fingerprint_of(t, width) for t in texts), dtype=np.uint64, count=len(texts))
        return pd.Series(values.view(np.int64))

    return F.coalesce(sign(text), F.lit(0))
