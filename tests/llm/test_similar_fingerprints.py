import random
import re

import numpy as np
import pytest
import xxhash

from caresift.llm import similar_fingerprints
from caresift.llm.fingerprints import fingerprint_of
from caresift.llm.similar_fingerprints import cheapest_limits, fingerprint_groups, near_links


def plain_fingerprint(text, width=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + width]) for i in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def groups(pairs, most=3):
    """Smallest id reachable, by comparing all pairs."""
    group = {i: i for i, _ in pairs}
    links = [(i, j) for k, (i, f) in enumerate(pairs) for j, g in pairs[k + 1:] if (f ^ g).bit_count() <= most]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


def test_fingerprint_is_the_majority_of_all_shingles():
    rnd = random.Random(1)
    texts = ["", None, " \t\n", "One", "one two", "É é ab", "a b c d a b c d", "x\x0by\x85z w"]
    texts += [" ".join(rnd.choices("abcdef", k=n)) for n in (3, 4, 50, 700)]
    assert [fingerprint_of(t, 3) for t in texts] == [plain_fingerprint(t) for t in texts]


def test_groups_equal_brute_force(spark):
    rnd = random.Random(2)
    word = lambda: "".join(rnd.choices("abcdefgh", k=rnd.randint(2, 6)))
    base = [word() for _ in range(150)]
    texts = ["", None, " ", "one", "ONE", "one two"] + [" ".join(word() for _ in range(40)) for _ in range(30)]
    for i in range(80):
        copy = list(base)
        for _ in range(i % 5):
            copy[rnd.randrange(150)] = word()
        texts.append(" ".join(copy))
    rnd.shuffle(texts)
    docs = [(500 + i, t, "clash") for i, t in enumerate(texts)]
    out = fingerprint_groups(spark.createDataFrame(docs, "doc_id bigint, text string, component_id string")).collect()
    expected = groups([(i, plain_fingerprint(t)) for i, t, _ in docs])
    assert {r.doc_id: r.component_id for r in out} == expected and len(out) == len(docs)
    assert {r.doc_id: r.fingerprint for r in out} == {i: f"{plain_fingerprint(t):016x}" for i, t, _ in docs}


@pytest.mark.parametrize("longest", [2_048, 60])
@pytest.mark.parametrize("most", [3, 4])
def test_crowded_lists_are_split_without_losing_links(spark, monkeypatch, longest, most):
    monkeypatch.setattr(similar_fingerprints, "LONGEST_LIST", longest)
    rng = np.random.default_rng(3)
    centers = rng.integers(0, 2**63, 6, dtype=np.uint64)
    values = {int(c) for c in centers}
    while len(values) < 500:  # many fingerprints that differ in few of the same bits
        flips = rng.choice(64, rng.integers(1, 9), replace=False, p=np.r_[np.full(14, 0.06), np.full(50, 0.0032)])
        values.add(int(rng.choice(centers)) ^ sum(1 << int(b) for b in flips))
    pairs = [(i, f) for i, f in enumerate(sorted(values))]
    signed = [(int(np.uint64(f).view(np.int64)), i) for i, f in pairs]
    links = near_links(spark.createDataFrame(signed, "f bigint, node bigint"), most).collect()
    by_id = dict(pairs)
    expected = groups(pairs, most)
    assert all((by_id[r.a] ^ by_id[r.b]).bit_count() <= 64 and expected[r.a] == expected[r.b] for r in links)
    group = {i: i for i in by_id}
    for _ in range(len(group)):
        before = dict(group)
        for r in links:
            group[r.a] = group[r.b] = min(group[r.a], group[r.b])
        if group == before:
            break
    assert group == expected


def test_limits_have_the_lowest_cost():
    costs = np.random.default_rng(4).integers(1, 100, (4, 3, 50)).cumsum(axis=1).astype(float)
    limits = cheapest_limits(costs, 3)
    assert (limits.sum(axis=0) == 0).all()
    cost = lambda choice, n: sum(costs[k, t, n] for k, t in enumerate(choice) if t >= 0)
    options = [c for c in np.ndindex(4, 4, 4, 4) if sum(c) == 4]
    for n in range(50):
        assert cost(limits[:, n], n) == min(cost([u - 1 for u in o], n) for o in options)


def test_missing_and_repeated_ids_and_empty_table(spark):
    rows = [(None, "a b c d"), (5, "a b c d"), (5, "w x y z"), (3, "w x y z"), (2, "a b c d"), (9, None), (8, "")]
    out = fingerprint_groups(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id or -1, r.component_id or -1) for r in out) == [(-1, -1), (2, 2), (3, 2), (5, 2), (5, 2), (8, 8), (9, 8)]
    assert fingerprint_groups(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
