"""Score texts for toxicity by weak supervision.

1. Word stems that toxic texts of a labelled sample use far more often than
   clean ones form a lexicon, beside a short fixed one.
2. Each stem is a voter, and so are patterns such as shouting and the human
   label. A generative model of their votes estimates how each voter behaves on
   toxic and on clean texts and how voters correlate, and gives every sample
   text a posterior label. Voters that repeat each other count once, and a
   label that all other evidence contradicts loses weight.
3. A linear classifier learns the posterior labels from stem rates and
   patterns. It alone scores new texts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caresift.llm.batches import encoded, text_slices, words_of
from caresift.session import stored

SAMPLE_DOCUMENTS = 20_000
STEM_LENGTHS = range(4, 9)
MOST_STEMS = 200
EVIDENCE = 30.0  # log-likelihood ratio that a stem needs; chance reaches it once in tens of millions of stems
MOST_USES = 4  # a text that repeats one word counts so many times
LABEL_DOUBT = 0.04  # least variance of a human label around the truth
REJECT_AT = 0.7
# Common English terms of abuse.
LEXICON = ("clown disgusting dumb fool garbage hate idiot imbecile kill loser moron pathetic pig scum shut stupid "
           "sucker trash ugly worthless").split()


def stems_of(word: bytes) -> list[str]:
    """The word's beginnings, for languages that inflect; a short word is its own stem."""
    text = word.decode("utf-8")
    return [text[:n] for n in STEM_LENGTHS if n <= len(text)] or [text]


def patterns(text: str, words: list[bytes]) -> list[float]:
    """Shouting, exclamation marks, odd symbols and repetition, each from 0 to 1."""
    data = encoded(text)
    size = max(1, len(data))
    upper = sum(map(data.count, (bytes([b]) for b in range(65, 91))))
    return [upper / size, min(1.0, 20 * data.count(b"!") / size), min(1.0, 20 * sum(map(data.count, (b"*", b"#", b"$", b"%", b"&"))) / size),
            1 - len(set(words)) / max(1, len(words))]


PATTERNS = 4


def stem_counts(texts: list[str], stems: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Uses of each stem per text, the texts' numbers of words, and their patterns."""
    number = {s: i for i, s in enumerate(stems)}
    split = [words_of(t) for t in texts]
    sizes = np.fromiter(map(len, split), dtype=np.int64, count=len(split))
    counts = np.zeros((len(texts), len(stems)))
    if sizes.sum():
        codes, distinct = pd.factorize(np.array([w for words in split for w in words], dtype=object))
        known = np.array([next((number[s] for s in stems_of(w) if s in number), -1) for w in distinct])[codes]
        owner = np.repeat(np.arange(len(texts)), sizes)[known >= 0]
        np.add.at(counts, (owner, known[known >= 0]), 1)
    return counts, sizes, np.array([patterns(t, w) for t, w in zip(texts, split)]).reshape(len(texts), PATTERNS)


def features(counts: np.ndarray, sizes: np.ndarray, style: np.ndarray) -> np.ndarray:
    """Roots of the stems' shares of a text's words, each alone and all together, the patterns, and 1."""
    rates = np.concatenate((counts, counts.sum(axis=1, keepdims=True)), axis=1) / np.maximum(1, sizes)[:, None]
    return np.concatenate((np.sqrt(np.minimum(1.0, 50 * rates)), style, np.ones((len(counts), 1))), axis=1)


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def posterior_labels(votes: np.ndarray, given: np.ndarray, rounds: int = 4) -> np.ndarray:
    """Each text's probability of being toxic under a generative model of all votes.

    Votes are normal with a mean per voter and class (its accuracy) and one
    covariance (how voters correlate). Expectation-maximisation starts from
    the labels given. These vote too, with a doubt that keeps them from
    confirming themselves.
    """
    votes = np.column_stack((votes, given))
    doubt = np.diag([0.02] * (votes.shape[1] - 1) + [LABEL_DOUBT])
    toxic = 0.05 + 0.9 * given
    for _ in range(rounds):
        share = toxic.mean()
        mean1 = toxic @ votes / toxic.sum()
        mean0 = (1 - toxic) @ votes / (1 - toxic).sum()
        a, b = votes - mean1, votes - mean0
        spread = (a.T @ (a * toxic[:, None]) + b.T @ (b * (1 - toxic)[:, None])) / len(votes)
        weight = np.linalg.solve(spread + doubt, mean1 - mean0)
        toxic = logistic((votes - (mean1 + mean0) / 2) @ weight + np.log(share / (1 - share)))
    return toxic


def fit_linear(x: np.ndarray, target: np.ndarray, penalty: float = 0.02, rounds: int = 40) -> np.ndarray:
    """Weights of a logistic regression on soft labels, by Newton's method."""
    weight = np.zeros(x.shape[1])
    ridge = penalty * np.eye(x.shape[1])
    ridge[-1, -1] = 1e-6
    for _ in range(rounds):
        p = logistic(x @ weight)
        step = np.linalg.solve((x * (p * (1 - p) + 1e-6)[:, None]).T @ x + ridge, x.T @ (p - target) + ridge @ weight)
        weight -= step
        if np.abs(step).max() < 1e-6:
            break
    return weight


@dataclass
class ToxicityModel:
    stems: list[str]
    weights: np.ndarray

    def predict(self, texts: list[str]) -> np.ndarray:
        parts = [logistic(features(*stem_counts(texts[a:b], self.stems)) @ self.weights) for a, b in text_slices(texts)]
        return np.concatenate(parts) if parts else np.empty(0)

    def score(self, text: Column) -> Column:
        """Probability from 0 to 1 that a text is toxic; a null text scores as an empty one."""
        model = self

        @F.pandas_udf("double")
        def predict(texts: pd.Series) -> pd.Series:
            return pd.Series(model.predict(texts.fillna("").tolist()))

        return predict(text)


def distinct_stems(ranked: list[str]) -> list[str]:
    """The best stems of which none begins another."""
    chosen: list[str] = []
    for stem in ranked:
        if not any(stem.startswith(c) or c.startswith(stem) for c in chosen):
            chosen.append(stem)
        if len(chosen) == MOST_STEMS:
            break
    return chosen


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS, id_column: str = "doc_id",
        text_column: str = "text", label_column: str = "toxic") -> ToxicityModel:
    """Fit the classifier on at most ``sample`` labelled texts, drawn by a hash of their id.

    ``labels`` has an id and a 0/1 label; rows without either are ignored, and
    of labels that disagree about one id, 1 counts. If the sample lacks one of
    the classes, the fixed lexicon alone decides.
    """
    known = labels.select(F.col(id_column).alias("doc_id"), F.col(label_column).cast("double").alias("label")).na.drop()
    drawn = known.groupBy("doc_id").agg(F.max("label").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    # The sample's ids are bounded by ``sample``, so they can be broadcast.
    texts = stored(docs.select(F.col(id_column).alias("doc_id"), F.coalesce(text_column, F.lit("")).alias("text"))
                   .join(F.broadcast(drawn), "doc_id").repartition(16, "doc_id"))

    def use(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        uses: tuple[Counter, Counter] = Counter(), Counter()
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"]):
                own: Counter = Counter()
                for word, n in Counter(words_of(text)).items():
                    for stem in stems_of(word):
                        own[stem] += n
                uses[int(label)].update({s: min(n, MOST_USES) for s, n in own.items()})
        every = list(uses[0] | uses[1])
        yield pd.DataFrame({"stem": every, "clean": [uses[0][s] for s in every], "toxic": [uses[1][s] for s in every]})

    classes = {r["label"]: r["count"] for r in texts.groupBy("label").count().collect()}
    if len(classes) < 2:
        weights = np.zeros(len(LEXICON) + 1 + PATTERNS + 1)
        weights[len(LEXICON)], weights[-1] = 8.0, -4.0
        return ToxicityModel(list(LEXICON), weights)
    share = classes[1.0] / (classes[0.0] + classes[1.0])
    toxic, clean = F.col("toxic"), F.col("clean")
    total = toxic + clean
    ratio = 2 * (toxic * F.log(toxic / (total * share)) + F.when(clean > 0, clean * F.log(clean / (total * (1 - share)))).otherwise(0.0))
    ranked = (texts.mapInPandas(use, "stem string, clean bigint, toxic bigint").groupBy("stem")
              .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
              .filter((toxic > 0) & (toxic * (1 - share) > 3 * clean * share) & (ratio >= EVIDENCE))
              .select("stem", F.round(ratio, 6).alias("evidence"))
              .orderBy(F.desc("evidence"), F.desc(F.length("stem")), "stem").limit(20 * MOST_STEMS))
    stems = distinct_stems([r["stem"] for r in ranked.collect()] + LEXICON)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for a, b in text_slices(batch["text"].tolist()):
                x = features(*stem_counts(batch["text"].tolist()[a:b], stems))
                yield pd.DataFrame({"label": batch["label"].to_numpy()[a:b], "x": list(x)})

    # At most ``sample`` rows of a few hundred numbers.
    rows = texts.mapInPandas(measure, "label double, x array<float>").toArrow()
    x = np.stack(rows["x"].to_numpy()).astype(float)
    given = rows["label"].to_numpy()
    votes = np.column_stack((x[:, :-1], x[:, len(stems)] == 0))  # the last one votes for clean texts
    return ToxicityModel(stems, fit_linear(x, posterior_labels(votes, given)))
