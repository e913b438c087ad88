"""Identify languages by unigram piece models summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary.
A word's probability is the sum over all ways to cut it into pieces, which a
forward pass computes position by position, for many words and all languages
at once. Expectation-maximisation fits the probabilities to a bounded sample of
labelled texts: executors add up how often each piece is expected to be used.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
import sentencepiece
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caresift.llm.batches import text_slices, words_of
from caresift.session import stored

SAMPLE_DOCUMENTS = 8_000
ROUNDS = 3
LONGEST_PIECE = 8
WORD_CHARS = 24  # longer words are cut here, which bounds the forward pass
WORDS_AT_ONCE = 32_768
UNDETERMINED = "und"
HAS_LETTER = regex.compile(r"\p{L}").search
_BASE = np.uint64(0x100000001B3)


def substring_hashes(chars: np.ndarray, longest: int) -> Iterator[np.ndarray]:
    """Hashes of the substrings of length 1, 2, ... that start in each column of a matrix of code points."""
    hashed = np.zeros(chars.shape, dtype=np.uint64)
    for n in range(min(longest, chars.shape[1])):
        hashed = hashed[:, :chars.shape[1] - n] * _BASE + chars[:, n:] + np.uint64(1)
        yield hashed


def char_matrix(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of the words, one row each, padded by zeros, and the words' lengths."""
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    chars = np.zeros((len(words), int(lengths.max())), dtype=np.uint64)
    chars[np.arange(chars.shape[1]) < lengths[:, None]] = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32)
    return chars, lengths


class Pieces:
    """The vocabulary's distinct lower-case pieces, looked up by hash. Number 0 stands for an unknown character."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        texts = {model.id_to_piece(i).replace("▁", "").lower() for i in range(model.get_piece_size())
                 if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i))}
        texts = sorted(t for t in texts if 0 < len(t) <= LONGEST_PIECE and t.isalpha())
        chars, lengths = char_matrix(texts)
        hashes = np.zeros(len(texts), dtype=np.uint64)
        for n, hashed in enumerate(substring_hashes(chars, LONGEST_PIECE), 1):
            hashes[lengths == n] = hashed[lengths == n, 0]
        order = np.argsort(hashes)
        self.hashes, self.count = hashes[order], len(texts) + 1

    def find(self, hashes: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, at + 1, 0)


@lru_cache(maxsize=1)
def pieces_of(path: str) -> Pieces:
    return Pieces(path)


def forward(found: list[np.ndarray], table: np.ndarray, length: int) -> np.ndarray:
    """Summed probability of all segmentations of each word's first 0, 1, ... characters, per language.

    ``found[n]`` holds the numbers of the pieces of n + 1 characters by start.
    """
    total = np.zeros((length + 1, len(found[0]), table.shape[1]))
    total[0] = 1.0
    for end in range(1, length + 1):
        for n in range(min(end, len(found))):
            number = found[n][:, end - n - 1]
            step = total[end - n - 1] * table[number]
            total[end] += step if n == 0 else np.where((number > 0)[:, None], step, 0.0)
    return total


def found_pieces(chars: np.ndarray, pieces: Pieces) -> list[np.ndarray]:
    return [pieces.find(h) for h in substring_hashes(chars, LONGEST_PIECE)]


def by_length(words: list[str]) -> Iterator[np.ndarray]:
    """Numbers of the words in groups of one length and bounded size."""
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    order = np.argsort(lengths, kind="stable")
    for group in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
        yield from np.array_split(group, -(-len(group) // WORDS_AT_ONCE))


def word_scores(words: list[str], pieces: Pieces, table: np.ndarray) -> np.ndarray:
    """Log probability of each word in each language."""
    scores = np.zeros((len(words), table.shape[1]))
    for group in by_length(words):
        chars, lengths = char_matrix([words[i] for i in group])
        scores[group] = np.log(forward(found_pieces(chars, pieces), table, int(lengths[0]))[-1])
    return scores


def expected_uses(words: list[str], weights: np.ndarray, pieces: Pieces, table: np.ndarray) -> np.ndarray:
    """How often each piece is used in ``weights`` copies of the words, over all segmentations of one language."""
    uses = np.zeros(pieces.count)
    for group in by_length(words):
        chars, lengths = char_matrix([words[i] for i in group])
        length, found = int(lengths[0]), found_pieces(chars, pieces)
        ahead = forward(found, table, length)[:, :, 0]
        # Probability of the rest of the word from each position on.
        behind = np.zeros_like(ahead)
        behind[length] = 1.0
        for start in range(length - 1, -1, -1):
            for n in range(min(length - start, len(found))):
                number = found[n][:, start]
                step = np.where((number > 0) | (n == 0), table[number, 0] * behind[start + n + 1], 0.0)
                behind[start] += step
                # ``behind`` from start + n + 1 on is complete, so the piece's share is known.
                np.add.at(uses, number, weights[group] * ahead[start] * step / ahead[length])
    return uses


def cut_words(words: list[bytes]) -> list[str]:
    """Decode words, cutting off what exceeds the longest length a forward pass takes into words of their own."""
    return [w[i:i + WORD_CHARS] for w in (b.decode("utf-8") for b in words) for i in range(0, len(w), WORD_CHARS)]


@dataclass
class LanguageModel:
    languages: list[str]
    table: np.ndarray  # piece number x language: probability
    vocabulary: str

    def classify(self, text: Column) -> Column:
        """The likeliest language of each text and its probability: struct (language, score).

        A text that is null or has no letter is ``und``, with score 0. So is
        every text if the model was fitted on nothing.
        """
        model = self  # its table of a few MB travels with the function

        @F.pandas_udf("struct<language:string,score:double>")
        def predict(texts: pd.Series) -> pd.DataFrame:
            texts = texts.fillna("").tolist()
            parts = [model.predict(texts[a:b]) for a, b in text_slices(texts)]
            return pd.DataFrame([r for part in parts for r in part], columns=["language", "score"])

        return predict(text)

    def predict(self, texts: list[str]) -> list[tuple[str, float]]:
        words: list[bytes] = []
        ends = [0]
        for text in texts:
            words += words_of(text)
            ends.append(len(words))
        if not words or not self.languages:
            return [(UNDETERMINED, 0.0)] * len(texts)
        codes, distinct = pd.factorize(np.array(words, dtype=object))
        parts = [cut_words([w]) for w in distinct]
        scores = word_scores([p for part in parts for p in part], pieces_of(self.vocabulary), self.table)
        first = np.cumsum([0] + [len(p) for p in parts[:-1]])
        scores = np.add.reduceat(scores, first)
        total = np.concatenate((np.zeros((1, len(self.languages))), np.cumsum(scores[codes], axis=0)))
        total = total[ends[1:]] - total[ends[:-1]]
        share = np.exp(total - total.max(axis=1, keepdims=True))
        share /= share.sum(axis=1, keepdims=True)
        best = total.argmax(axis=1)
        return [(self.languages[k], float(share[i, k])) if HAS_LETTER(texts[i]) else (UNDETERMINED, 0.0)
                for i, k in enumerate(best)]


def shares(sizes: dict[str, int], total: int) -> dict[str, int]:
    """Share out ``total`` texts evenly; what small languages leave goes to larger ones, and each gets one at least."""
    out: dict[str, int] = {}
    for lang in sorted(sizes, key=lambda k: (sizes[k], k)):
        out[lang] = min(sizes[lang], max(1, total // (len(sizes) - len(out))))
        total -= out[lang]
    return out


def draw(known: DataFrame, sample: int) -> DataFrame:
    """Draw each language's share of ``sample`` rows of (lang, text, _order), those with the lowest ``_order``.

    Counts by the bit length of ``_order`` show below which power of two each
    share lies, so that only about twice the sample is ever sorted.
    """
    bits = F.length(F.bin("_order"))
    counts: dict[str, dict[int, int]] = {}
    for lang, length, count in known.groupBy("lang", bits).count().collect():  # at most 63 rows per language
        counts.setdefault(lang, {})[length] = count
    limits = []
    for lang, share in shares({k: sum(v.values()) for k, v in counts.items()}, sample).items():
        lengths = sorted(counts[lang])
        reached = np.cumsum([counts[lang][n] for n in lengths])
        limits.append((lang, share, lengths[int(np.searchsorted(reached, share))]))
    limits = known.sparkSession.createDataFrame(limits, "lang string, share int, longest int")
    number = F.row_number().over(Window.partitionBy("lang").orderBy("_order"))
    return (known.join(F.broadcast(limits), "lang").filter(bits <= F.col("longest")).withColumn("number", number)
            .filter("number <= share").select(known.columns))


def fit(labelled: DataFrame, vocabulary: str, label_column: str = "lang", text_column: str = "text",
        order_column: str = "doc_id", sample: int = SAMPLE_DOCUMENTS, rounds: int = ROUNDS) -> LanguageModel:
    """Fit piece probabilities on at most ``sample`` labelled texts, drawn per language by a hash of ``order_column``.

    Every labelled language is learnt, however rare; with more languages than
    ``sample``, one text of each is drawn.
    ``vocabulary`` is the path of a sentencepiece model that every executor can
    open. Rows without label or text are ignored.
    """
    known = labelled.select(F.col(label_column).alias("lang"), F.col(text_column).alias("text"),
                            F.shiftrightunsigned(F.xxhash64(order_column), 1).alias("_order")).na.drop()
    drawn = draw(known, sample).repartition(16, "_order")

    @F.pandas_udf("array<string>")
    def split_words(texts: pd.Series) -> pd.Series:
        return pd.Series([cut_words(words_of(t)) for t in texts])

    counts = stored(drawn.select("lang", F.explode(split_words("text")).alias("word")).groupBy("lang", "word").count())
    languages = [r[0] for r in counts.select("lang").distinct().orderBy("lang").collect()]
    pieces = pieces_of(vocabulary)
    table = np.full((pieces.count, len(languages)), 1.0 / pieces.count)

    for _ in range(rounds if languages else 0):
        def expect(batches: Iterator[pd.DataFrame], table=table) -> Iterator[pd.DataFrame]:
            known_pieces = pieces_of(vocabulary)
            uses = {k: np.zeros(known_pieces.count) for k in languages}
            for batch in batches:
                for lang, part in batch.groupby("lang"):
                    one = table[:, [languages.index(lang)]]
                    uses[lang] += expected_uses(part["word"].tolist(), part["count"].to_numpy(), known_pieces, one)
            for lang, values in uses.items():
                used = np.flatnonzero(values)
                yield pd.DataFrame({"lang": lang, "piece": used, "uses": values[used]})

        uses = counts.mapInPandas(expect, "lang string, piece int, uses double").groupBy("lang", "piece").agg(F.sum("uses"))
        table = np.full(table.shape, 0.1)
        for lang, piece, value in uses.collect():  # at most the vocabulary's size per language
            table[piece, languages.index(lang)] += value
        table /= table.sum(axis=0)
        table[0] = table[0].min() / 100  # an unknown character says little, and the same in every language
    return LanguageModel(languages, table, vocabulary)
