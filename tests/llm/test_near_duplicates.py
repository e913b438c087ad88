import json
import os
import random
import re
import subprocess
import sys

import numpy as np

import caresift

from caresift.llm.near_duplicates import near_duplicate_groups, rare_shingles, super_minhash
from caresift.llm.shingles import mixed, shingle_sets

WIDTH = 4


def shingles(text, width=WIDTH):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def brute_force(docs):
    """Smallest id reachable over links, by comparing all pairs."""
    sets = [(i, shingles(t)) for i, t in docs]
    group = {i: i for i, _ in docs}
    changed = True
    links = [(a, b) for k, (a, s) in enumerate(sets) for b, t in sets[k + 1:]
             if s and t and 100 * len(s & t) >= 80 * len(s | t)]
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


def made_up_documents():
    rnd = random.Random(3)
    word = lambda: "".join(rnd.choices("abcdefgh", k=rnd.randint(2, 6)))
    docs, base = [], [word() for _ in range(150)]
    for i in range(60):  # a large group of near copies, some only linked through others
        text = list(base)
        for _ in range(i % 8):
            text[rnd.randrange(len(text))] = word()
        docs.append(" ".join(text))
    drift = [word() for _ in range(80)]
    for _ in range(25):  # each text is close to the next one only
        drift[rnd.randrange(len(drift))] = word()
        drift[rnd.randrange(len(drift))] = word()
        docs.append(" ".join(drift))
    docs += ["Same  text\there now"] * 5 + ["same text here NOW", "one", "one two", "one", "", " \n ", None, None, "é É"]
    docs += [" ".join(word() for _ in range(60)) for _ in range(20)]
    docs += ["x " * 3000, "x y " * 3000]
    rnd.shuffle(docs)
    return [(1000 + i, t) for i, t in enumerate(docs)]


def test_groups_equal_brute_force(spark):
    docs = made_up_documents()
    df = spark.createDataFrame([(i, t, "clash") for i, t in docs], "doc_id bigint, text string, component_id string")
    rows = near_duplicate_groups(df, WIDTH).collect()
    assert len(rows) == len(docs)
    assert {r.doc_id: r.component_id for r in rows} == brute_force(docs)
    assert {r.doc_id: r.n_shingles for r in rows} == {i: len(shingles(t)) for i, t in docs}
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


def test_missing_and_repeated_ids_and_empty_table(spark):
    rows = [(None, "a b c d e f"), (2, "a b c d e f"), (2, "a b c d e f"), (1, "a b c d e f"), (None, None)]
    out = near_duplicate_groups(spark.createDataFrame(rows, "doc_id bigint, text string"), WIDTH).collect()
    assert sorted((r.doc_id or -1, r.component_id or -1, r.kept) for r in out) == [
        (-1, -1, True), (-1, -1, True), (1, 1, True), (2, 1, False), (2, 1, False)]
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_each_text_of_a_repeated_id_links(spark):
    rnd = random.Random(5)
    first, second = ([str(rnd.random()) for _ in range(60)] for _ in range(2))
    rows = [(1, " ".join(first[:-1])), (5, " ".join(first)), (5, " ".join(second)), (7, " ".join(second[1:])), (8, "alone")]
    out = near_duplicate_groups(spark.createDataFrame(rows, "doc_id bigint, text string"), WIDTH).collect()
    assert {(r.doc_id, r.component_id) for r in out} == {(1, 1), (5, 1), (7, 1), (8, 8)}


def test_large_group_with_many_unlinked_members_equals_brute_force(spark):
    rnd = random.Random(8)
    base, other = ([f"w{rnd.randrange(500)}" for _ in range(120)] for _ in range(2))
    other[:95] = base[:95]
    docs = []
    for i in range(240):  # copies of two related texts; some add or lose words, many are too far from all others
        text = list(rnd.choice((base, base, other)))
        for _ in range(rnd.randrange(12)):
            place = rnd.randrange(len(text))
            text[place:place + rnd.choice((1, 1, 2))] = [f"n{rnd.randrange(40)}"] * rnd.choice((0, 1, 1, 2))
        docs.append((i, " ".join(text)))
    out = near_duplicate_groups(spark.createDataFrame(docs, "doc_id bigint, text string"), WIDTH).collect()
    expected = brute_force(docs)
    assert len(set(expected.values())) > 40
    assert {r.doc_id: r.component_id for r in out} == expected


def test_rare_shingles_hold_one_that_similar_sets_share(spark):
    rnd = random.Random(2)
    sets = {i: set(rnd.sample(range(60), rnd.randint(30, 58))) for i in range(60)}
    df = spark.createDataFrame([(i, sorted(s)) for i, s in sets.items()], "class bigint, s array<bigint>")
    rare = {(r["class"], r.bucket): r.largest for r in rare_shingles(df, 80).collect()}
    similar = [(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    assert similar
    for a, b in similar:
        assert any(rare.get((a, x), 0) >= len(sets[b]) and rare.get((b, x), 0) >= len(sets[a]) for x in sets[a] & sets[b])


def test_signature_estimates_similarity_with_low_variance():
    rng = np.random.default_rng(0)
    estimates = []
    for _ in range(200):
        items = mixed(rng.integers(0, 2**62, 300).astype(np.uint64))
        a, b = super_minhash([items[:270], np.concatenate((items[:240], items[270:]))])
        estimates.append((a == b).mean())
    assert abs(np.mean(estimates) - 0.8) < 0.01
    assert np.std(estimates) < (0.8 * 0.2 / 97) ** 0.5  # that of independent hashes


def test_very_long_text_goes_through_in_chunks():
    text = "word%d " * 900_000 % tuple(range(900_000))
    assert len(shingle_sets([text, "a b"], WIDTH)[0]) == 900_000 - WIDTH + 1


SHUFFLED_RUN = """
import sys
from pyspark.sql import SparkSession
from caresift.llm import near_duplicates
source, folder = sys.argv[1:]
conf = {"spark.master": "local[4]", "spark.ui.enabled": "false", "spark.sql.shuffle.partitions": "4",
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.eventLog.enabled": "true", "spark.eventLog.compress": "false",
        "spark.eventLog.dir": f"file://{folder}", "spark.sql.warehouse.dir": f"{folder}-warehouse"}
spark = SparkSession.builder.config(map=conf).getOrCreate()
near_duplicates.BROADCAST_BYTES = 200_000  # lists of ids fit, the texts don't
print("kept", near_duplicates.near_duplicate_groups(spark.read.json(source, "doc_id bigint, text string")).filter("kept").count())
spark.stop()
"""


def test_texts_too_many_to_broadcast_take_little_shuffle(tmp_path):
    rnd = random.Random(4)
    texts = []
    for _ in range(300):  # made-up families of near copies
        base = ["".join(rnd.choices("abcdefghijklmnop", k=6)) for _ in range(300)]
        for _ in range(5):
            text = list(base)
            text[rnd.randrange(300)] = "changed"
            texts.append(" ".join(text))
    source, events = tmp_path / "docs.json", tmp_path / "events"
    source.write_text("".join(json.dumps({"doc_id": i, "text": t}) + "\n" for i, t in enumerate(texts)))
    events.mkdir()
    root = os.path.dirname(os.path.dirname(caresift.__file__))
    run = subprocess.run([sys.executable, "-c", SHUFFLED_RUN, str(source), str(events)], capture_output=True, text=True,
                         timeout=300, env={**os.environ, "PYTHONPATH": os.pathsep.join([root, os.environ.get("PYTHONPATH", "")])})
    assert "kept 300" in run.stdout, run.stderr[-2000:]
    tasks = [json.loads(line) for f in events.rglob("*") if f.is_file() and not f.name.startswith(".")
             for line in f.open() if "SparkListenerTaskEnd" in line]
    moved = sum(t["Task Metrics"]["Shuffle Write Metrics"]["Shuffle Bytes Written"] for t in tasks if t.get("Task Metrics"))
    assert 0 < moved < 3 * sum(map(len, texts))
