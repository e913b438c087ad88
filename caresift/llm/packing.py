"""Pack tokenized documents into as few fixed-length training sequences as possible.

Executors tokenize the texts and keep only each piece's size and checksum.
Pieces are dealt evenly over blocks, and each block is packed by itself: best
fit, longest piece first, then a local search that moves pieces, or exchanges
one or two of them for one, from the emptiest sequence into fuller ones. Each
step raises the sum of squared fills, so sequences drain until they are empty.
A block holds thousands of sequences and wastes less than one of them, so
packing by blocks costs next to nothing.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from caresift.llm.token_counts import PRE_TOKEN, byte_symbols

SEQUENCE_TOKENS = 2048
SEPARATOR_ID = 0
BLOCK_DOCUMENTS = 10_000
SWEEPS = 2
PIECES = "array<struct<piece:int,start:bigint,length:bigint,ids_crc32:bigint>>"


class FastEncoder:
    """Token ids of a byte-level BPE file; the compiled encoder gives the ids of the library's own, faster."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        to_byte = byte_symbols()
        ranks = {bytes(to_byte[c] for c in token): i for token, i in spec["model"]["vocab"].items()
                 if token not in special}
        self.fast = tiktoken.Encoding("corpus", pat_str=PRE_TOKEN, mergeable_ranks=ranks, special_tokens=special)
        self.path = path

    def ids(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # its split rule gives up on very long runs of white space
            return np.array(Tokenizer.from_file(self.path).encode(text, add_special_tokens=False).ids, dtype=np.uint32)


@lru_cache(maxsize=2)
def encoder(path: str) -> FastEncoder:
    return FastEncoder(path)


def cut(ids: np.ndarray, size: int) -> list[dict]:
    """A document's pieces: all but the first have exactly ``size`` tokens."""
    first = len(ids) % size or size
    bounds = [0, *range(first, len(ids) + 1, size)]
    raw = ids.astype("<u4")
    return [{"piece": i, "start": a, "length": b - a, "ids_crc32": zlib.crc32(raw[a:b].tobytes())}
            for i, (a, b) in enumerate(zip(bounds, bounds[1:]))]


def best_fit(lengths: np.ndarray, size: int) -> list[list[int]]:
    """Sequences as lists of piece numbers: each takes the longest piece left that fits, until none does."""
    waiting: dict[int, list[int]] = {}
    for i in np.argsort(lengths, kind="stable")[::-1]:
        waiting.setdefault(int(lengths[i]), []).append(int(i))
    present = sum(1 << n for n in waiting)  # bit n: a piece of length n is waiting
    bins = []
    while present:
        room, content = size, []
        while fitting := present & ((2 << room) - 1):
            n = fitting.bit_length() - 1
            content.append(waiting[n].pop())
            room -= n
            if not waiting[n]:
                present ^= 1 << n
        bins.append(content)
    return bins


def drain(bins: list[list[int]], lengths: np.ndarray, size: int) -> list[list[int]]:
    """Empty underfull sequences by moves and exchanges that each raise the sum of squared fills.

    The emptiest sequence gives a piece away where it fits tightest. If none
    fits, it exchanges one or two of its pieces for a shorter one of a fuller
    sequence. A sequence that can do neither rests until the next sweep. The
    search ends when the number of sequences reaches its lower bound, when a
    sweep exchanges nothing, or after ``SWEEPS`` of them.
    """
    fill = np.array([lengths[b].sum() for b in bins], dtype=np.int64)
    least = -(-int(fill.sum()) // size)
    used = len(bins)
    slot = np.zeros(len(lengths), dtype=np.int64)
    for b, content in enumerate(bins):
        slot[content] = b
    final = np.zeros(len(bins), dtype=bool)
    sweep, exchanged = 0, False

    def place(item: int, target: int) -> None:
        source = slot[item]
        bins[source].remove(item)
        bins[target].append(item)
        fill[source] -= lengths[item]
        fill[target] += lengths[item]
        slot[item] = target

    while used > least:
        open_bins = np.flatnonzero((fill > 0) & (fill < size) & ~final)
        if not len(open_bins):
            sweep += 1
            if not exchanged or sweep == SWEEPS:
                break
            final[:], exchanged = False, False  # exchanges may have made room for a sequence that was stuck
            continue
        source = int(open_bins[np.argmin(fill[open_bins])])
        while bins[source]:
            targets = np.flatnonzero((fill >= fill[source]) & (fill < size))
            targets = targets[targets != source]
            if not len(targets):
                break
            room = size - fill[targets]
            own = sorted(bins[source], key=lambda i: -lengths[i])
            moved = next((i for i in own if lengths[i] <= room.max()), None)
            if moved is not None:
                fits = np.flatnonzero(room >= lengths[moved])
                place(moved, int(targets[fits[np.argmin(room[fits])]]))
                continue
            others = np.fromiter((i for t in targets for i in bins[t]), dtype=np.int64)
            gap = size - fill[slot[others]]
            groups = [(i,) for i in own] + [(a, b) for k, a in enumerate(own) for b in own[k + 1:]]
            best, gain = None, 0
            for group in groups:
                rise = lengths[list(group)].sum() - lengths[others]
                rise = np.where((rise > 0) & (rise <= gap), rise, 0)
                k = int(np.argmax(rise))
                if rise[k] > gain:
                    best, gain = (group, int(others[k])), rise[k]
            if best is None:
                break
            target = int(slot[best[1]])
            place(best[1], source)
            for item in best[0]:
                place(item, target)
            exchanged = True
        final[source] = True
        used = int((fill > 0).sum())
    return [b for b in bins if b]


def pack_lengths(lengths: np.ndarray, size: int) -> list[list[int]]:
    """Sequences as lists of piece numbers; no sequence exceeds ``size``."""
    full = np.flatnonzero(lengths == size)
    rest = np.flatnonzero(lengths < size)
    packed = drain(best_fit(lengths[rest], size), lengths[rest], size)
    return [[int(i)] for i in full] + [[int(rest[i]) for i in b] for b in packed]


def pack(docs: DataFrame, vocabulary: str, size: int = SEQUENCE_TOKENS, block_documents: int = BLOCK_DOCUMENTS,
         id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Place every piece of every document in a sequence of at most ``size`` tokens.

    A document is its text's ids and one separator id. Only longer documents
    are cut, and only their first piece may be short. A null or empty text is
    the separator alone. Repeated rows are packed once each. An empty table
    gives no rows. Other columns of ``docs`` are ignored. Result: doc_id,
    piece, start, length, ids_crc32, sequence_id, offset.
    """

    @F.pandas_udf(PIECES)
    def tokenized(texts: pd.Series) -> pd.Series:
        encode = encoder(vocabulary).ids
        return pd.Series([cut(np.append(encode(t), np.uint32(SEPARATOR_ID)), size) for t in texts.fillna("")])

    def place(block: pd.DataFrame) -> pd.DataFrame:
        lengths = block["length"].to_numpy()
        number, offset = np.zeros(len(block), dtype=np.int64), np.zeros(len(block), dtype=np.int64)
        base = int(block["_block"].iloc[0]) << 40
        for k, content in enumerate(pack_lengths(lengths, size)):
            number[content] = base + k
            offset[content] = np.cumsum(lengths[content]) - lengths[content]
        return block.drop(columns="_block").assign(sequence_id=number, offset=offset)

    blocks = max(1, -(-docs.count() // block_documents))
    pieces = (docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("_text"))
              .select("doc_id", tokenized("_text").alias("_pieces"),
                      # Consecutive rows go to different blocks: an even deal that no key can unbalance.
                      (F.monotonically_increasing_id() % blocks).alias("_block"))
              .select("_block", "doc_id", F.inline("_pieces")))
    kind = dict(docs.dtypes)[id_column]
    return pieces.groupBy("_block").applyInPandas(
        place, f"doc_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint")
