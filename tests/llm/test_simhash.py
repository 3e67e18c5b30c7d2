"""Fingerprints, links and groups against brute force."""

import random

import pytest
import xxhash

from orderlens.llm import simhash
from orderlens.llm.components import connected_components


def plain_fingerprint(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [words[i : i + 3] for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(b" ".join(x), 42) for x in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(fingerprints, distance):
    """The least member reachable from each, by repeated comparison with all others."""
    group = dict.fromkeys(fingerprints)
    for start in sorted(fingerprints):
        if group[start] is not None:
            continue
        todo, group[start] = [start], start
        while todo:
            x = todo.pop()
            for y in fingerprints:
                if group[y] is None and (x ^ y).bit_count() <= distance:
                    group[y] = start
                    todo.append(y)
    return group


@pytest.mark.parametrize("distance", [1, 2])
@pytest.mark.parametrize("paired", [0, 3, 10_000])
def test_links_connect_what_brute_force_connects(spark, monkeypatch, distance, paired):
    """Both ways of finding links, on clouds of close fingerprints and on lone ones."""
    monkeypatch.setattr(simhash, "PAIRED_KEY_ROWS", paired)
    rng = random.Random(distance)
    found = {0}
    for _ in range(25):
        cloud = [rng.getrandbits(64)]
        for _ in range(rng.choice([0, 1, 3, 40])):
            x = rng.choice(cloud)
            for bit in rng.sample(range(64), rng.choice([1, 2, 3])):
                x ^= 1 << bit
            cloud.append(x)
        found.update(cloud)
    signed = {x - (1 << 64) if x >> 63 else x: x for x in found}
    rows = spark.createDataFrame([(x,) for x in signed], "fingerprint long")
    links = [(r.a, r.b) for r in simhash.fingerprint_links(rows, distance).collect()]
    assert all(0 < (signed[a] ^ signed[b]).bit_count() <= distance for a, b in links)
    edges = spark.createDataFrame(links, "a long, b long")
    component = {r.node: r.component for r in connected_components(edges).collect()}
    groups = plain_groups(found, distance)
    least = {}
    for x, u in signed.items():
        least.setdefault(groups[u], set()).add(component.get(x, x))
    assert all(len(x) == 1 for x in least.values()) and len(set.union(*least.values())) == len(least)


def test_a_long_path_is_one_component(spark):
    order = list(range(200))
    random.Random(1).shuffle(order)
    edges = spark.createDataFrame([*zip(order, order[1:]), (5, 5), (None, 3), (900, 901)], "a long, b long")
    rows = [(r.node, r.component) for r in connected_components(edges).collect()]
    assert sorted(rows) == [(i, 0) for i in range(200)] + [(900, 900), (901, 900)]
    assert connected_components(edges.limit(0)).count() == 0


def test_groups_of_documents(spark):
    long = " ".join(f"w{i}" for i in range(4000))
    texts = ["A b\tC d", "a B c  D", "", None, "\n", "one", "one two", long, long + " end", "a b c e", "a b c"]
    docs = spark.createDataFrame([(i * 7 % 11, t, i) for i, t in enumerate(texts)], "doc_id long, text string, fingerprint int")
    found = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    plain = {i * 7 % 11: plain_fingerprint(t) for i, t in enumerate(texts)}
    assert {i: r.fingerprint % (1 << 64) for i, r in found.items()} == plain
    groups = plain_groups(set(plain.values()), 2)
    for i, r in found.items():
        assert r.component_id == min(j for j in plain if groups[plain[j]] == groups[plain[i]])
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
