"""Count the tokens of each text under a byte-level BPE vocabulary.

A batch's distinct pre-tokens lie in one flat symbol array with an offset per
pre-token. Every round looks up the merge rank of all neighbouring symbols at
once, and each pre-token applies its own lowest-ranked merge wherever it
occurs. The number of rounds is that of the merge steps of the slowest
pre-token, not of the text's length. What survives is counted.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from caresift.llm.batches import encoded, text_slices

# The split rule of the public byte-level BPE vocabularies.
PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
NO_MERGE = np.int32(2**31 - 1)


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 bytes stand for themselves, the others for the
    characters from U+0100 on, in order.
    """
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class MergeTable:
    """A vocabulary file's merges as sorted arrays: (left id, right id) to rank and merged id."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocab = spec["model"]["vocab"]
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.width = max(vocab.values()) + 1
        keys = np.array([vocab[a] * self.width + vocab[b] for a, b in merges], dtype=np.int64)
        order = np.argsort(keys)
        self.keys = keys[order]
        self.ranks = order.astype(np.int32)
        self.merged = np.array([vocab[a + b] for a, b in merges], dtype=np.int32)
        self.byte_ids = np.zeros(256, dtype=np.int32)
        for symbol, byte in byte_symbols().items():
            self.byte_ids[byte] = vocab[symbol]
        special = [t["content"] for t in spec.get("added_tokens", []) if t.get("special")]
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = left.astype(np.int64) * self.width + right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.ranks[at], NO_MERGE)


@lru_cache(maxsize=2)
def merge_table(path: str) -> MergeTable:
    return MergeTable(path)


def surviving_symbols(words: list[bytes], table: MergeTable) -> np.ndarray:
    """The number of tokens of each non-empty pre-token."""
    result = np.zeros(len(words), dtype=np.int64)
    sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    symbols = table.byte_ids[np.frombuffer(b"".join(words), dtype=np.uint8)]
    owner = np.repeat(np.arange(len(words)), sizes)
    while len(symbols):
        starts = np.flatnonzero(np.diff(owner, prepend=-1))
        ranks = np.full(len(symbols), NO_MERGE)
        inside = np.flatnonzero(owner[1:] == owner[:-1])
        ranks[inside] = table.pair_ranks(symbols[inside], symbols[inside + 1])
        lowest = np.minimum.reduceat(ranks, starts)
        lengths = np.diff(starts, append=len(symbols))
        done = lowest == NO_MERGE
        result[owner[starts[done]]] = lengths[done]
        hits = np.flatnonzero((ranks == np.repeat(lowest, lengths)) & (ranks != NO_MERGE))
        # In a run such as "aaaa", every second pair overlaps the one before it.
        run_start = np.flatnonzero(np.diff(hits, prepend=-2) != 1)
        place = np.arange(len(hits)) - np.repeat(run_start, np.diff(run_start, append=len(hits)))
        hits = hits[place % 2 == 0]
        symbols[hits] = table.merged[ranks[hits]]
        keep = np.repeat(~done, lengths)
        keep[hits + 1] = False
        symbols, owner = symbols[keep], owner[keep]
    return result


def count_batch(texts: list[str], path: str) -> np.ndarray:
    """Token counts of a batch; a special token's string inside a text counts as that one token."""
    table, split = merge_table(path), regex.compile(PRE_TOKEN)
    counts = np.zeros(len(texts), dtype=np.int64)
    for start, end in text_slices(texts):
        words: list[str] = []
        ends = []
        for i in range(start, end):
            if table.special and table.special.search(texts[i]):
                parts = table.special.split(texts[i])
                counts[i] += len(parts) - 1
                for part in parts:
                    words += split.findall(part)
            else:
                words += split.findall(texts[i])
            ends.append(len(words))
        if words:
            codes, distinct = pd.factorize(np.array(words, dtype=object))
            totals = np.concatenate(([0], np.cumsum(surviving_symbols([encoded(w) for w in distinct], table)[codes])))
            counts[start:end] += np.diff(totals[np.array([0, *ends])])
    return counts


def token_count(text: Column, vocabulary: str) -> Column:
    """The number of tokens of ``text`` (long), without begin, end or padding tokens.

    ``vocabulary`` is the path of a byte-level BPE file in the ``tokenizers``
    JSON format that every executor can open. Null and empty texts have 0
    tokens. Texts are never truncated.
    """

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        return pd.Series(count_batch(texts.fillna("").tolist(), vocabulary))

    return F.coalesce(count(text), F.lit(0))
