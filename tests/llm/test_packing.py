import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from caresift.llm.packing import best_fit, drain, pack, pack_lengths
from caresift.llm.token_counts import count_batch, token_count

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TEXTS = ["", None, "a" * 5000, "  \n\n  x", "<|endoftext|>hi <|endoftext|>", "aaaa aaa aa", "日本語テキスト🙂🙂", "tab\t\tx  ",
         "don't DON'T we'll", " " * 300_000 + "x", "0123456789" * 500, "é" * 999, "one two three " * 3000]


def library_ids(text):
    return Tokenizer.from_file(VOCABULARY).encode(text or "", add_special_tokens=False).ids


def test_token_counts_equal_the_library(spark):
    want = [len(library_ids(t)) for t in TEXTS]
    assert list(count_batch([t or "" for t in TEXTS], VOCABULARY)) == want
    df = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id int, text string")
    assert [r[0] for r in df.select(token_count(df.text, VOCABULARY)).collect()] == want


def test_pieces_hold_the_library_ids_without_gaps(spark):
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS * 2)], "doc_id bigint, text string, piece int")
    out = pack(df, VOCABULARY, size=512, block_documents=10).toPandas()
    for doc, own in out.sort_values("piece").groupby("doc_id"):
        ids = np.array(library_ids((TEXTS * 2)[doc]) + [0], dtype="<u4")
        assert own.length.sum() == len(ids) and (own.length[1:] == 512).all()
        for p in own.itertuples():
            assert p.ids_crc32 == zlib.crc32(ids[p.start:p.start + p.length].tobytes())
    for _, own in out.sort_values("offset").groupby("sequence_id"):
        assert (own.offset == own.length.cumsum() - own.length).all() and own.length.sum() <= 512
    assert pack(df.limit(0), VOCABULARY).count() == 0


@pytest.mark.parametrize("low,high,waste", [(1, 2048, 0.01), (100, 900, 0.01), (500, 1000, 0.08)])
def test_few_sequences(low, high, waste):
    lengths = np.random.default_rng(1).integers(low, high, 4000)
    bins = pack_lengths(lengths, 2048)
    assert sorted(i for b in bins for i in b) == list(range(4000))
    assert max(lengths[b].sum() for b in bins) <= 2048
    assert len(bins) <= (1 + waste) * lengths.sum() / 2048 + 1


def test_local_search_exchanges_pieces_to_empty_a_sequence():
    lengths = np.array([6, 3, 5, 4, 2])
    assert len(drain([[0, 1], [2, 3], [4]], lengths, 10)) == 2
    assert len(best_fit(np.full(7, 5), 10)) == 4
