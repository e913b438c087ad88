import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from caresift.llm import token_alignment
from caresift.llm.token_alignment import PAIR_BASE, align_tokens, gallop, overlaps, with_agreement
from caresift.llm.token_counts import byte_symbols

PATHS = [os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
TEXTS = ["", None, "One small text.", " two  spaces ", "naïve café déjà 漢字かな 🙂", "tabs\tand\nlines", "<|endoftext|> </s> <s>", "▁ mark",
         "x" * 300, "a\x00b", "1234567 89", "ﬁne ligature", "don't won't", " " * 50, "One small text."]


def token_bytes():
    plain, symbols = Tokenizer.from_file(PATHS[0]), byte_symbols()
    plain.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=PATHS[1])
    a = lambda t: [(i, bytes(symbols[c] for c in plain.id_to_token(i))) for i in plain.encode(t, add_special_tokens=False).ids]
    b = lambda t: [(i, bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode())
                   for i in pieces.encode(t)]
    return a, b


def plain_alignment(text, a_of, b_of):
    """Groups and links from the byte range of every token, comparing all pairs."""
    a, b, raw = a_of(" " + (text or "")), b_of(text or ""), b" " + (text or "").encode()
    if not text or b"".join(x for _, x in a) != raw or b"".join(x for _, x in b) != raw:
        return [], [], [], []
    spans = []
    for tokens in (a, b):
        ends = np.cumsum([len(x) for _, x in tokens]).tolist()
        spans.append([(i, s, e) for (i, _), s, e in zip(tokens, [0, *ends], ends)])
    links = [(i, j) for i, s, e in spans[0] for j, t, f in spans[1] if s < f and t < e]
    cuts = sorted({e for *_, e in spans[0]} & {e for *_, e in spans[1]})
    groups = [[[str(i) for i, s, e in side if lo <= s and e <= hi] for side in spans] for lo, hi in zip([0, *cuts], cuts)]
    return [i for i, _ in a], [i for i, _ in b], links, groups


@pytest.mark.parametrize("sent", [token_alignment.SENT_PAIRS, 0])
def test_equals_comparison_of_all_byte_ranges(spark, monkeypatch, sent):
    monkeypatch.setattr(token_alignment, "SENT_PAIRS", sent)
    plain = [plain_alignment(t, *token_bytes()) for t in TEXTS]
    count = Counter(link for _, _, links, _ in plain for link in links)
    most = defaultdict(int)
    for (_, j), n in count.items():
        most[j] = max(most[j], n)
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS)], "doc_id bigint, text string, pairs string")
    rows = {r.doc_id: r for r in with_agreement(align_tokens(docs, *PATHS)).collect()}
    assert len(rows) == len(TEXTS) and sum(r.n_a > 0 for r in rows.values()) >= 10
    for i, (a, b, links, groups) in enumerate(plain):
        assert rows[i].asDict() == {
            "doc_id": i, "n_a": len(a), "n_b": len(b), "n_groups": len(groups), "n_links": len(links),
            "groups": ";".join(",".join(x) + "|" + ",".join(y) for x, y in groups), "count_sum": sum(count[x] for x in links),
            "n_best": sum(count[x] == most[x[1]] for x in links)}


def test_search_finds_every_place():
    rnd = random.Random(0)
    for _ in range(300):
        size = rnd.randint(1, 60)
        last = size + rnd.randint(0, 100)
        pick = lambda n: np.array(sorted(rnd.sample(range(1, last), min(n, last - 1)) + [last]))
        short, long = pick(rnd.randint(0, 8)), pick(size)
        assert gallop(short.tolist(), long.tolist()) == np.searchsorted(long, short).tolist()
        a, b, last_a, last_b = overlaps(short, long)
        starts = lambda ends: np.concatenate(([0], ends[:-1]))
        expected = [(i, j) for i in range(len(short)) for j in range(len(long))
                    if starts(short)[i] < long[j] and starts(long)[j] < short[i]]
        assert list(zip(a.tolist(), b.tolist())) == expected and (short[last_a] == long[last_b]).all()
        assert len(last_a) == len(set(short.tolist()) & set(long.tolist()))


def test_pairs_name_both_tokens_and_an_empty_table_stays_empty(spark):
    docs = spark.createDataFrame([(7, "ab")], "doc_id int, text string")
    (row,) = align_tokens(docs, *PATHS).collect()
    a, b = row.groups.split("|")
    assert {p // PAIR_BASE for p in row.pairs} == set(map(int, a.split(","))) and {p % PAIR_BASE for p in row.pairs} == set(map(int, b.split(",")))
    assert with_agreement(align_tokens(docs.limit(0), *PATHS)).count() == 0
