"""SimHash groups and connected components against plain pairwise versions."""

import random
import re
from collections import defaultdict

import xxhash

from papersift.llm.components import connected_components
from papersift.llm.simhash import near_duplicates, near_links
from tests.llm.conftest import ODD_ROWS


def groups_of(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        root[find(a)] = find(b)
    sets = defaultdict(set)
    for n in nodes:
        sets[find(n)].add(n)
    return {frozenset(s) for s in sets.values()}


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_documents_match_pairwise_comparison(spark, odd_docs):
    draw = random.Random(3)
    base = [" ".join(draw.choices(["alpha", "Beta", "gamma", "delta", "Epsilon", "zeta"], k=300)) for _ in range(5)]
    rows = [(100 + i, t) for i, t in enumerate(base)] + [(200 + i, t + " tail") for i, t in enumerate(base)]
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))
    got = near_duplicates(docs).collect()
    texts = [(i, t) for i, t, _ in ODD_ROWS] + rows
    prints = [(i, plain_fingerprint(t)) for i, t in texts]
    assert sorted((r.doc_id or 0, r.fingerprint) for r in got) == sorted((i or 0, f"{p:016x}") for i, p in prints)
    distinct = {p for _, p in prints}
    groups = groups_of(distinct, [(a, b) for a in distinct for b in distinct if (a ^ b).bit_count() <= 4])
    least = {p: min(i for i, q in prints if q in g and i is not None) if any(i for i, q in prints if q in g) else None for g in groups for p in g}
    assert {(r.fingerprint, r.component_id) for r in got} == {(f"{p:016x}", least[p]) for p in distinct}
    assert any(r.doc_id >= 200 and r.component_id < 200 for r in got if r.doc_id)


def test_links_join_all_close_fingerprints_also_in_split_buckets(spark):
    draw = random.Random(5)
    prints = {draw.getrandbits(64) for _ in range(200)}
    for centre in [draw.getrandbits(64) for _ in range(5)]:
        for _ in range(60):
            centre ^= sum(1 << b for b in draw.sample(range(64), draw.randint(1, 5)))
            prints.add(centre)
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in prints]
    links = near_links(spark.createDataFrame(signed, "bits long"), 4, cell_rows=8).collect()
    found = [(a % (1 << 64), b % (1 << 64)) for a, b in links]
    assert groups_of(prints, found) == groups_of(prints, [(a, b) for a in prints for b in prints if (a ^ b).bit_count() <= 4])


def test_components_of_chains_stars_and_odd_links(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, 100 + i) for i in range(1, 40)] + [(7, 7), (None, 3), (200, 201), (201, 200), (200, 201)]
    rows = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    sets = defaultdict(set)
    for r in rows:
        sets[r.root].add(r.node)
    assert {frozenset(s) for s in sets.values()} == {frozenset(range(51)), frozenset(range(100, 140)), frozenset({200, 201})}


def test_no_documents(no_docs):
    assert near_duplicates(no_docs).collect() == []
