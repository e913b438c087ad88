"""Align the tokens of two tokenizers over the same text, and count which of them go together.

Both tokenizers cut the same bytes, so each gives a rising list of token ends.
The shorter list drives a galloping search through the longer one: from the
last place on, the step doubles until it passes the wanted end, and a binary
search finds the place within the last step. Ends found in both lists cut the
text into groups. The places of two neighbouring ends tell which tokens of the
longer list a token overlaps.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from caresift.llm.batches import encoded, text_slices
from caresift.llm.packing import encoder
from caresift.session import stored

SLICE_CHARS = 1_000_000
PAIR_BASE = 2**32  # a pair of token ids is one number: the byte token times this, plus the piece
SENT_PAIRS = 2_000_000  # counted pairs go to every executor up to this many, well under 100 MB


class ByteTokens:
    """A byte-level BPE vocabulary: ids of a text, and the bytes of each id. Special tokens' strings are plain text."""

    def __init__(self, path: str):
        self.path, self.fast = path, encoder(path).fast
        special = {self.fast.encode_single_token(s) for s in self.fast.special_tokens_set}
        self.bytes = [b"" if i in special else self.fast.decode_single_token_bytes(i) for i in range(self.fast.n_vocab)]
        self.lengths = np.array([len(b) for b in self.bytes])

    def ids(self, text: str) -> list[int]:
        try:
            return self.fast.encode_ordinary(text)
        except ValueError:  # its split rule gives up on very long runs of white space
            whole = Tokenizer.from_file(self.path)
            whole.encode_special_tokens = True
            return whole.encode(text, add_special_tokens=False).ids


class PieceTokens:
    """A sentencepiece vocabulary and the bytes of each id. It puts a space in front of a text."""

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.bytes = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode()
                      for i, p in enumerate(pieces)]
        self.lengths = np.array([len(b) for b in self.bytes])


@lru_cache(maxsize=1)
def vocabularies(bytes_path: str, pieces_path: str) -> tuple[ByteTokens, PieceTokens]:
    return ByteTokens(bytes_path), PieceTokens(pieces_path)


def gallop(short: list[int], long: list[int]) -> list[int]:
    """For each number of a rising list, the place of the first one in the other list that is not smaller."""
    places, at, last = [], 0, len(long) - 1
    for end in short:
        if long[at] < end:
            step = 1
            while at + step < last and long[at + step] < end:
                at, step = at + step, 2 * step
            at = at + 1 if step == 1 else bisect_left(long, end, at + 1, min(at + step, last) + 1)
        places.append(at)
    return places


def overlaps(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Pairs (a, b) of overlapping tokens, and the last token of each group in a and in b.

    Both lists of ends rise and finish at the same byte.
    """
    if len(ends_b) < len(ends_a):
        b, a, last_b, last_a = overlaps(ends_b, ends_a)
        return a, b, last_a, last_b
    places = np.array(gallop(ends_a.tolist(), ends_b.tolist()), dtype=np.int64)
    common = ends_b[places] == ends_a
    first = np.concatenate(([0], (places + common)[:-1]))
    counts = places - first + 1
    a = np.repeat(np.arange(len(ends_a)), counts)
    b = np.arange(len(a)) - np.repeat(np.cumsum(counts) - counts - first, counts)
    return a, b, np.flatnonzero(common), places[common]


def aligned(text: str, a: list[int], b: list[int], left: ByteTokens, right: PieceTokens) -> tuple | None:
    """Both id lists as arrays and their ``overlaps``; None if the text is empty or a tokenizer changes its bytes."""
    raw = b" " + encoded(text)
    if not text or b"".join([left.bytes[i] for i in a]) != raw or b"".join([right.bytes[i] for i in b]) != raw:
        return None
    a, b = np.array(a, dtype=np.int64), np.array(b, dtype=np.int64)
    return a, b, *overlaps(np.cumsum(left.lengths[a]), np.cumsum(right.lengths[b]))


@lru_cache(maxsize=1)
def id_digits(size: int) -> np.ndarray:
    """The decimal digits of every id below ``size`` as characters, one row each, with zero bytes around them."""
    width = len(str(size)) + 1
    return np.frombuffer(b"".join([str(i).encode().ljust(width, b"\0") for i in range(size)]), dtype=np.uint8).reshape(size, width)


def group_text(a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray, size: int) -> str:
    """The groups as ``a1,a2|b1;a3|b2,b3``; all ids are below ``size``."""
    marks_a, marks_b = np.full(len(a), ord(","), np.uint8), np.full(len(b), ord(","), np.uint8)
    marks_a[last_a], marks_b[last_b] = ord("|"), ord(";")
    group_a = np.cumsum(marks_a == ord("|")) - (marks_a == ord("|"))
    group_b = np.cumsum(marks_b == ord(";")) - (marks_b == ord(";"))
    place_a = np.arange(len(a)) + np.concatenate(([0], last_b + 1))[group_a]  # behind the earlier groups' b tokens
    place_b = np.arange(len(b)) + last_a[group_b] + 1
    ids, marks = np.empty(len(a) + len(b), np.int64), np.empty(len(a) + len(b), np.uint8)
    ids[place_a], ids[place_b], marks[place_a], marks[place_b] = a, b, marks_a, marks_b
    chars = id_digits(size)[ids]
    chars[:, -1] = marks
    return chars[chars != 0][:-1].tobytes().decode()


def align_tokens(docs: DataFrame, bytes_path: str, pieces_path: str, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, n_links, groups, pairs, times) for each row of ``docs``.

    ``bytes_path`` is a byte-level BPE file in the ``tokenizers`` JSON format (a)
    and ``pieces_path`` a sentencepiece model (b); every executor must have both.
    ``groups`` lists the ids between two ends that both tokenizers share, as
    ``a1,a2|b1;a3|b2,b3``. ``pairs`` holds the distinct pairs of overlapping
    tokens, each as a * ``PAIR_BASE`` + b, and ``times`` how often each occurs.
    A text that is null or empty, or whose bytes a tokenizer changes, has no
    tokens: zeros, an empty text and empty lists. Other columns are ignored.
    """
    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"]
    nothing = (0, 0, 0, 0, "", [], [])

    def row(text: str, b_ids: list[int]) -> tuple:
        left, right = vocabularies(bytes_path, pieces_path)
        found = aligned(text, left.ids(" " + text), b_ids, left, right)
        if found is None:
            return nothing
        a, b, at_a, at_b, last_a, last_b = found
        pairs, times = np.unique(a[at_a] * PAIR_BASE + b[at_b], return_counts=True)
        return len(a), len(b), len(last_a), len(at_a), group_text(
            a, b, last_a, last_b, max(len(left.bytes), len(right.bytes))), pairs, times

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, texts = batch["doc_id"], batch["text"].fillna("").tolist()
            for start, end in text_slices(texts, SLICE_CHARS):
                pieces = vocabularies(bytes_path, pieces_path)[1].model.encode(texts[start:end], num_threads=1)
                rows = pd.DataFrame([row(t, b) for t, b in zip(texts[start:end], pieces)], columns=names[1:])
                rows.insert(0, "doc_id", ids.iloc[start:end].to_numpy())
                yield rows

    id_type = docs.schema[id_column].dataType.simpleString()
    return docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")).mapInPandas(
        align, f"doc_id {id_type}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, "
               "pairs array<bigint>, times array<bigint>")


def with_agreement(alignments: DataFrame) -> DataFrame:
    """Replace ``pairs`` and ``times`` by how well each row's links agree with those of all rows.

    The count of a pair is how many links of all rows join these two ids.
    ``count_sum`` adds the counts of a row's links. ``n_best`` is how many of
    them join a piece to the byte token that it meets most often, ties included.
    """
    rows = stored(alignments.withColumn("_row", F.monotonically_increasing_id()))
    links = rows.select("_row", F.explode(F.arrays_zip("pairs", "times")).alias("l")).select("_row", "l.pairs", "l.times")
    counts = stored(links.groupBy("pairs").agg(F.sum("times").alias("n")))
    piece = F.pmod("pairs", F.lit(PAIR_BASE)).alias("piece")
    most = stored(counts.groupBy(piece).agg(F.max("n").alias("most")))  # one row per piece of the vocabulary
    judged = stored(counts.withColumn("piece", piece).join(most, "piece").select("pairs", "n", (F.col("n") == F.col("most")).alias("best")))
    judged = F.broadcast(judged) if judged.count() <= SENT_PAIRS else judged
    sums = links.join(judged, "pairs").groupBy("_row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("n")).alias("count_sum"))
    return rows.drop("pairs", "times").join(sums, "_row", "left").drop("_row").fillna(0, ["n_best", "count_sum"])
