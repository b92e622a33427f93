"""Fingerprint groups, document search and the filter audit against brute force, on small texts made up for the test."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from loanlens.llm.filter_audit import audit_filters
from loanlens.llm.fingerprint_groups import BITS, NEIGHBOURS, allocate_thresholds, close_prints, fingerprint_groups, majority_bits
from loanlens.llm.components import connected_components
from loanlens.llm.lexical_search import BallTree, read_items, search_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
# Columns that are not read but bear names the operators use themselves.
SCHEMA = "doc_id long, text string, source string, print long, component string, copies int, digest int, fails int, terms int, rank int, score string"


def _lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def _rows() -> list[tuple[int | None, str | None, str | None]]:
    rng = random.Random(8)
    words = [f"w{k}" for k in range(60)] + ["ÉTÉ", "été", "c++", "a_b", "x&y", "Total", "#1"]
    rows = [(k, " ".join(rng.choice(words) for _ in range(rng.choice([2, 3, 30, 220, 300]))), rng.choice(["web", "books", None])) for k in range(100, 160)]
    rows += [(1, None, "web"), (2, "", None), (3, " \t\n ", ""), (4, "One", "web"), (5, "one", "web"), (6, "a b", "web"), (7, "x" * 300_000, "books")]
    rows += [(200 + k, rows[5][1], "web") for k in range(20)] + [(300, rows[6][1] + " tail", "books")]
    # The same row twice, an id with two texts, and rows without an id.
    return rows + [rows[0], (101, "another text", "web"), (None, rows[5][1], "web"), (None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(*r, 1, "c", 2, 3, 4, 5, 6, "s") for r in _rows()], SCHEMA)


def _fingerprint(text: str | None) -> int:
    words = WORD.findall(_lower(text))
    shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(BITS) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _groups(nodes: list[int]) -> dict[int, set[int]]:
    """Nodes reachable from each over steps of two bits or fewer."""
    left, found = set(nodes), {}
    while left:
        group, edge = set(), {left.pop()}
        while edge:
            group |= edge
            edge = {x for x in left if any((x ^ y).bit_count() <= 2 for y in edge)}
            left -= edge
        found |= dict.fromkeys(group, group)
    return found


def test_fingerprint_groups(docs):
    rows = [(k, _fingerprint(text)) for k, text, _ in _rows()]
    groups = _groups([p for _, p in rows])
    want = Counter((k, f"{p:016x}", min((i for i, q in rows if q in groups[p] and i is not None), default=None)) for k, p in rows)
    assert Counter(map(tuple, fingerprint_groups(docs).collect())) == want


def test_a_long_text_is_hashed_in_blocks(monkeypatch):
    text = _rows()[3][1] + " \n"
    monkeypatch.setattr("loanlens.llm.fingerprint_groups.WORDS_AT_ONCE", 1)
    assert majority_bits(text, 3) == _fingerprint(text)
    assert majority_bits("one two", 3) == _fingerprint("one two")


def test_crowded_buckets_lose_no_link(spark):
    rng = random.Random(3)
    centre, nodes = rng.getrandbits(BITS), {rng.getrandbits(BITS) for _ in range(200)}
    # Far more fingerprints around one centre than a bucket may hold.
    nodes |= {centre ^ sum(1 << b for b in rng.sample(range(BITS), rng.choice([2, 3, 4, 5]))) for _ in range(12 * NEIGHBOURS)}
    signed = {n: n - (1 << BITS) if n >> (BITS - 1) else n for n in nodes}
    links = close_prints(spark.createDataFrame([(s,) for s in signed.values()], "print long"))
    assert all((r.a ^ r.b).bit_count() <= 2 or ((r.a ^ r.b) & (2**BITS - 1)).bit_count() <= 2 for r in links.collect())
    got = dict(connected_components(links).collect())
    want = {signed[n]: min(signed[x] for x in group) for n, group in _groups([*nodes]).items() if len(group) > 1}
    assert got == want


def test_thresholds_are_the_cheapest():
    rng = random.Random(1)
    costs = [[0.0, *(rng.random() * 10**e for e in range(3))] for _ in range(3)]
    choices = [(sum(c[e + 1] for c, e in zip(costs, t, strict=True)), list(t)) for t in np.ndindex(4, 4, 4) for t in [[e - 1 for e in t]] if sum(t) == 0]
    cost, chosen = allocate_thresholds(costs, 0)
    assert (pytest.approx(cost), chosen) == min(choices)


def _ranking(rows, items, top):
    held = [(k, Counter(TERM.findall(_lower(text)))) for k, text, _ in rows]
    held = [(k, c, c.total()) for k, c in held if c]
    n_docs, n_terms = len(held), sum(n for *_, n in held)
    holders = Counter(t for _, c, _ in held for t in c)
    for item, text in items:
        scored = []
        for k, c, n in held:
            share = {t: 10**9 * c[t] // (1000 * c[t] + 8 * (25 + 75 * n * n_docs // n_terms)) for t in c}
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1))) * share.get(t, 0) for t in TERM.findall(_lower(text)))
            scored += [(-score, k)] if score and k is not None else []
        yield from ((item, place, k, -score) for place, (score, k) in enumerate(sorted(scored)[:top], 1))


def test_search_ranks_all_documents(spark, docs, monkeypatch):
    monkeypatch.setattr("loanlens.llm.lexical_search.LEAF_ROWS", 2)
    items = [(1, "w1 w2 W3 été w1"), (2, "one"), (3, None), (4, ""), (5, "unknown"), (6, _rows()[5][1]), (7, "w9 total"), (7, "w9 total")]
    got = search_documents(docs, spark.createDataFrame(items, "item_id int, text string"), top=5)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert Counter(map(tuple, got.collect())) == Counter(_ranking(_rows(), items, 5))


def test_balls_are_pruned():
    rng = np.random.default_rng(2)
    topics = np.repeat(np.arange(20), 100)
    shares = np.where(rng.random((2000, 200)) < 0.3, 500_000, 0) * (np.arange(200) // 10 == topics[:, None])
    tree = BallTree(shares, np.full(200, 3000))
    leaders = []
    scored = tree.search(np.arange(30, 40), np.ones(10, dtype=np.int64), np.arange(2000), leaders, 10)
    assert scored < 500
    scores = shares[:, 30:40].sum(axis=1) * 3000
    assert sorted(leaders, reverse=True) == sorted(((int(s), -k) for k, s in enumerate(scores)), reverse=True)[:10]


def test_filter_audit(spark, docs):
    labels = [(k, k % 2, int(k % 5 == 0)) for k in range(100, 140)] + [(141, None, 1), (100, 0, 1), (None, 1, 1)]
    known = defaultdict(lambda: (0, 0))
    for k, good, toxic in labels:
        if k is not None:
            known[k] = max(known[k][0], good or 0), max(known[k][1], toxic)
    first = {}
    for k, text, _ in _rows():
        if k is not None:
            first[text or ""] = min(k, first.get(text or "", k))
    fails = defaultdict(list)
    for k, text, source in _rows():
        text, words = text or "", WORD.findall(text or "")
        failed = {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": bool(re.search("[#$%&*|]", text)), "E": k is not None and k > first[text],
        }
        fails[source or ""].append((failed, *known[k]))
    want, shapley = {}, Counter()
    for part, rows in fails.items():
        for order in permutations("ABCDE"):
            left = rows
            for step, f in enumerate(order, 1):
                gone, left = [r for r in left if r[0][f]], [r for r in left if not r[0][f]]
                failing = [r for r in rows if r[0][f]]
                shapley[part, f] += len(gone)
                alone = sum(sum(r[0].values()) == 1 for r in failing)
                want[part, "".join(order), step] = [len(left), len(gone), len(failing) - len(gone), alone, sum(r[1] for r in gone), sum(r[2] for r in gone)]
    want = {(part, order, step): [*v, shapley[part, order[step - 1]]] for (part, order, step), v in want.items()}
    got = audit_filters(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    assert {(r.part, r.filter_order, r.step): [*r[3:]] for r in got} == want
    assert len(got) == len(want)


def test_empty_tables_give_empty_results(spark, docs):
    none, items = docs.limit(0), spark.createDataFrame([(1, "one")], "item_id int, text string")
    assert fingerprint_groups(none).count() == 0
    assert search_documents(none, items).count() == 0
    assert search_documents(docs, items.limit(0)).count() == 0
    assert len(read_items(items.where(F.lit(False))).vocabulary) == 0
    assert audit_filters(none, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0
