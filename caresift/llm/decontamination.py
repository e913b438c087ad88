"""Find benchmark passages in training texts with one Aho-Corasick automaton.

Benchmark texts are normalised to words, and every run of ten words becomes a
pattern (a shorter text is one pattern). Training texts are normalised alike
and scanned once. Normalising maps bytes one to one, so that each match leads
back to its place in the original text. The automaton's patterns are broadcast
in blocks of bounded size. Usually one block holds them all. With a larger
benchmark each batch of texts meets one block after the other, so that a task
never holds more than one automaton.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caresift.llm.batches import encoded

WINDOW_WORDS = 10
BLOCK_BYTES = 16_000_000
# Digits, lower-case letters and all non-ASCII bytes are parts of words; A-Z is lower-cased.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
HITS = "struct<words:bigint,runs:array<struct<first:bigint,last:bigint,start:bigint,end:bigint>>,items:array<string>>"

# A worker process keeps the last automaton, for the next batch or task.
_last: dict[str, ahocorasick.Automaton] = {}


def windows(text: str, size: int) -> set[str]:
    """The text's patterns: runs of ``size`` words between single spaces, as bytes held in characters."""
    words = encoded(text).translate(WORD_BYTES).split()
    if not words:
        return set()
    return {f" {b' '.join(words[i:i + size]).decode('latin-1')} " for i in range(max(1, len(words) - size + 1))}


def build(patterns: list[tuple[str, list[str]]]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for pattern, items in patterns:
        automaton.add_word(pattern, (pattern.count(" ") - 1, items))
    automaton.make_automaton()
    return automaton


def kept_automaton(key: str, block) -> ahocorasick.Automaton:
    if key not in _last:
        _last.clear()
        _last[key] = build(block.value)
    return _last[key]


def scan(text: str, automaton: ahocorasick.Automaton) -> tuple[int, list[tuple[int, int]], set[str]]:
    """Number of words, the runs of words that match a pattern (first, end), and the items found."""
    words = encoded(text).translate(WORD_BYTES).split()
    if not words or not len(automaton):
        return len(words), [], set()
    line = f" {b' '.join(words).decode('latin-1')} "
    found = list(automaton.iter(line))
    if not found:
        return len(words), [], set()
    gaps = np.flatnonzero(np.frombuffer(line.encode("latin-1"), dtype=np.uint8) == 32)
    ends = np.searchsorted(gaps, [at for at, _ in found])
    return (len(words), [(int(end) - size, int(end)) for end, (_, (size, _)) in zip(ends, found)],
            {item for _, (_, items) in found for item in items})


def located(text: str, runs: list[tuple[int, int]]) -> list[dict]:
    """Join overlapping or touching runs of words and add their code points in the original text."""
    joined: list[list[int]] = []
    for first, end in sorted(runs):
        if joined and first <= joined[-1][1]:
            joined[-1][1] = max(joined[-1][1], end)
        else:
            joined.append([first, end])
    if not joined:
        return []
    data = encoded(text)
    space = np.concatenate(([True], np.frombuffer(data.translate(WORD_BYTES), dtype=np.uint8) == 32, [True]))
    edges = np.flatnonzero(space[1:] != space[:-1])
    place = lambda byte: len(data[:byte].decode("utf-8"))
    return [{"first": a, "last": b, "start": place(edges[2 * a]), "end": place(edges[2 * b - 1])} for a, b in joined]


class Benchmark:
    """A benchmark's windows, ready to look for in any text column.

    The windows are collected block by block and never exceed ``block_bytes``
    in one broadcast.
    """

    def __init__(self, items: DataFrame, size: int = WINDOW_WORDS, block_bytes: int = BLOCK_BYTES,
                 id_column: str = "item_id", text_column: str = "text"):
        spark = items.sparkSession
        rows = items.select(F.col(id_column).cast("string"), F.col(text_column)).na.drop()
        self.blocks = []
        patterns: dict[str, list[str]] = defaultdict(list)
        held = 0
        for item, text in rows.toLocalIterator():
            for window in windows(text, size):
                patterns[window].append(item)
                held += len(window)
            if held > block_bytes:
                self.blocks.append(spark.sparkContext.broadcast(list(patterns.items())))
                patterns, held = defaultdict(list), 0
        self.blocks.append(spark.sparkContext.broadcast(list(patterns.items())))

    def hits(self, text: Column) -> Column:
        """For each text: its number of words, the runs of hit words, and the benchmark items found.

        A run has word numbers ``first`` to ``last`` and code points ``start``
        to ``end``, ends exclusive. A null or empty text has no words.
        """
        blocks, key = self.blocks, uuid.uuid4().hex

        @F.pandas_udf(HITS)
        def look(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            for texts in batches:
                texts = texts.fillna("").tolist()
                rows = [[0, [], set()] for _ in texts]
                for number, block in enumerate(blocks):
                    automaton = kept_automaton(f"{key}-{number}", block)
                    for row, text in zip(rows, texts):
                        row[0], runs, items = scan(text, automaton)
                        row[1] += runs
                        row[2] |= items
                yield pd.DataFrame({"words": [r[0] for r in rows],
                                    "runs": [located(t, r[1]) for t, r in zip(texts, rows)],
                                    "items": [sorted(r[2]) for r in rows]})

        return look(text)


def hit_words(hits: Column) -> Column:
    """How many of a text's words lie in benchmark passages."""
    return F.aggregate(hits["runs"], F.lit(0).cast("bigint"), lambda n, run: n + run["last"] - run["first"])
