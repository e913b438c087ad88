import random
import re

from pyspark.sql import functions as F

from caresift.llm.decontamination import Benchmark, hit_words


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text, items, size=10):
    words, hit, found = words_of(text), set(), set()
    for item, passage in items:
        own = words_of(passage)
        n = min(size, len(own))
        windows = {tuple(own[i:i + n]) for i in range(len(own) - n + 1)} if own else set()
        for i in range(len(words) - n + 1 if n else 0):
            if tuple(words[i:i + n]) in windows:
                hit.update(range(i, i + n))
                found.add(str(item))
    return len(words), len(hit), sorted(found)


def made_up_tables():
    rnd = random.Random(2)
    word = lambda: rnd.choice(["Él", "un", "b2", "dog", "cat", "日本", "x"])
    items = [(i, " ".join(word() for _ in range(rnd.choice([0, 1, 3, 10, 12, 25])))) for i in range(30)]
    items += [(30, None), (31, "..!"), (32, items[5][1]), (None, "nobody asked this question before")]
    docs = ["", None, "...", items[3][1], "A  " + items[4][1].upper().replace("É", "é") + "?!"]
    for _ in range(40):
        text = [word() for _ in range(60)]
        text[20:20] = re.sub(" ", lambda _: rnd.choice([" ", ", ", "\n-- "]), rnd.choice(items[:30])[1]).split(" ")
        docs.append(" ".join(text))
    return items, docs


def test_hits_equal_brute_force_in_one_block_or_many(spark):
    items, docs = made_up_tables()
    known = [(i, t) for i, t in items if i is not None]
    df = spark.createDataFrame(list(enumerate(docs)), "doc_id int, text string")
    table = spark.createDataFrame(items, "item_id int, text string")
    want = [brute_force(t, known) for t in docs]
    for block_bytes in (10**7, 2000):
        benchmark = Benchmark(table, block_bytes=block_bytes)
        assert (len(benchmark.blocks) > 1) == (block_bytes == 2000)
        rows = df.select("doc_id", benchmark.hits(F.col("text")).alias("h")).select("doc_id", "h.*", hit_words(F.col("h"))).collect()
        assert [(r[1], r[4], r[3]) for r in sorted(rows)] == want


def test_offsets_lead_back_to_the_original_text(spark):
    passage = "the quick brown fox jumps over the lazy dog again today"
    text = "Ça! 🙂 The QUICK, brown fox -- jumps over\nthe lazy dog; again today. End"
    benchmark = Benchmark(spark.createDataFrame([(1, passage)], "item_id int, text string"))
    run = spark.createDataFrame([(text,)], "t string").select(benchmark.hits(F.col("t"))["runs"][0]).first()[0]
    assert text[run.start:run.end] == "The QUICK, brown fox -- jumps over\nthe lazy dog; again today"


def test_letters_whose_bytes_look_like_white_space(spark):
    items = [(1, "on va à la plage à midi avec Åsa et à vélo"), (2, "хорошо что Россия и Рим так хороши в холод и в жару"), (3, "他的 考 試")]
    docs = [f"Före. {text}! Efter" for _, text in items]
    benchmark = Benchmark(spark.createDataFrame(items, "item_id int, text string"))
    df = spark.createDataFrame(list(enumerate(docs)), "doc_id int, text string").select("doc_id", benchmark.hits(F.col("text")).alias("h"))
    rows = df.select("doc_id", "h.*", hit_words(F.col("h"))).collect()
    assert [(r[1], r[4], r[3]) for r in sorted(rows)] == [brute_force(t, items) for t in docs]
    assert [r[4] for r in sorted(rows)] == [len(words_of(text)) for _, text in items]


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "item_id int, text string")
    benchmark = Benchmark(empty)
    assert empty.select(benchmark.hits(F.col("text"))).count() == 0
    row = spark.createDataFrame([("a b",)], "text string").select(benchmark.hits(F.col("text")).alias("h")).first()
    assert row.h.words == 2 and row.h.items == []
