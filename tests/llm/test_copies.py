"""Exact copies, near copies and repeated passages against brute force.  All texts are made up for the tests."""

import collections
import hashlib
import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from cinerank.llm import repeated_text
from cinerank.llm.components import connected_components
from cinerank.llm.exact_dedup import exact_duplicates
from cinerank.llm.repeated_text import remove_repeats
from cinerank.llm.simhash import near_duplicates, near_fingerprints
from cinerank.storage import materialize

#: Names that the operators use themselves.
CLASHING = "doc_id long, text string, key string, row string, content string, root string, name string"


def table(spark, texts):
    return spark.createDataFrame([(i, t, "k", "r", "c", "o", "n") for i, t in enumerate(texts)], CLASHING)


def test_exact_duplicates(spark):
    texts = ["a  b", "a b", "a\tb", None, "", " ", "a b ", "x" * 50_000, "x" * 50_000, "ü\n\nz", "ü z"] + ["copy of  it"] * 40
    groups = collections.defaultdict(list)
    for i, t in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", t or "")].append(i)
    want = {(i, v[0], len(v), i == v[0], hashlib.sha256(k.encode()).hexdigest()) for k, v in groups.items() for i in v}
    assert {tuple(r) for r in exact_duplicates(table(spark, texts)).collect()} == want
    assert exact_duplicates(table(spark, texts).limit(0)).count() == 0


def fingerprint(text):
    words = [bytes(b | 32 if 65 <= b <= 90 else b for b in w) for w in (text or "").encode().split()]
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def lowest_reachable(n, links):
    root = list(range(n))
    for _ in range(n):
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_near_duplicates(spark):
    chance = random.Random(1)
    base = [chance.choice("one two three four five six seven Eight".split()) + str(chance.randrange(30)) for _ in range(400)]
    texts = [None, "", "  ", "one", "One", "a b", " ".join(base), " ".join(base)]
    for _ in range(30):
        words = list(base)
        words[chance.randrange(400)] = "changed"
        texts.append(" ".join(words))
    texts += [" ".join(chance.choices(base, k=50)) for _ in range(20)]
    prints = [fingerprint(t) for t in texts]
    links = [(a, b) for a in range(len(texts)) for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= 3]
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates(table(spark, texts)).collect()}
    assert found == {i: (f"{p:016x}", c) for i, (p, c) in enumerate(zip(prints, lowest_reachable(len(texts), links)))}
    assert near_duplicates(table(spark, texts).limit(0)).count() == 0


def test_links_keep_near_fingerprints_connected(spark):
    """Differences of up to three bits in one block, two or three, and four bits that don't count."""
    chance = random.Random(2)
    prints = [0]
    for _ in range(150):
        prints.append(chance.choice(prints) ^ sum(1 << b for b in chance.sample(range(chance.choice([16, 64])), chance.randint(1, 4))))
    prints = sorted(set(prints))
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    found = near_fingerprints(spark.createDataFrame([(p,) for p in signed], "fingerprint long")).collect()
    at = {p: i for i, p in enumerate(signed)}
    links = [(at[r.a], at[r.b]) for r in found]
    assert all((prints[a] ^ prints[b]).bit_count() <= 3 for a, b in links)
    every = [(a, b) for a in range(len(prints)) for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= 3]
    assert lowest_reachable(len(prints), links) == lowest_reachable(len(prints), every)


def test_components_of_a_long_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert {n: r for n, r in found.items() if n != r} == {**{i: 0 for i in range(1, 41)}, **{i: 100 for i in range(101, 160)}}


def test_long_texts_are_sampled_alike_in_stretches(monkeypatch):
    chance = np.random.default_rng(4)
    data = np.concatenate([chance.integers(97, 100, 3000), np.full(500, 97), chance.integers(97, 100, 900)]).astype(np.uint8)
    ends = np.array([1000, 1000, 2500, len(data)])
    whole = repeated_text.sample_places(data, ends, 40, 16)
    monkeypatch.setattr(repeated_text, "STRETCH", 170)
    assert all(np.array_equal(a, b) for a, b in zip(whole, repeated_text.all_sample_places(data, ends, 40, 16)))


@pytest.mark.parametrize("length", [20, 33, 100])
def test_removed_repeats(spark, length):
    chance = random.Random(length)
    some = lambda n, letters="abcdefgh é": "".join(chance.choice(letters) for _ in range(n))
    passages = [some(chance.randint(10, max(60, 2 * length))) for _ in range(12)]
    texts = ["".join(chance.choice([chance.choice(passages), some(chance.randint(0, 30))]) for _ in range(chance.randint(0, 8))) for _ in range(120)]
    texts += ["a" * 70, "a" * 3000, "ab" * 400, None, "", passages[0], *texts[:5]]
    # One passage, a little longer than the strings, in many texts of their own.
    texts += [some(150) + passages[0] + texts[3][:length] + some(150) for _ in range(80)]
    coded = [(t or "").encode() for t in texts]
    starts = collections.Counter(t[i : i + length] for t in coded for i in range(len(t) - length + 1))
    want = {}
    for doc, t in enumerate(coded):
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if starts[t[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        want[doc] = (len(t), sum(gone), len(re.findall(b"\1+", gone)), bytes(b for b, g in zip(t, gone) if not g))
    for compared in (1000, 0):  # names compared in one task, or by further names
        assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeats(table(spark, texts), length, compared).collect()} == want
    assert remove_repeats(table(spark, texts).limit(0), length).count() == 0


def test_strings_around_common_places_stay_off_the_driver(spark, monkeypatch):
    """They take little space as files, yet each is a row; the texts are read once for them."""
    plans = {}

    def watched(df, name="table", compression=None):
        plans.setdefault(name, []).append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df, name, compression)

    monkeypatch.setattr(repeated_text, "materialize", watched)
    chance = random.Random(5)
    some = lambda n: "".join(chance.choice("abcdefgh") for _ in range(n))
    passage = some(60)
    # Only half of the texts that follow share more than the passage.
    texts = [some(50) + passage + (passage[:30] if i % 2 else some(30)) + some(50) for i in range(60)]
    remove_repeats(table(spark, texts), 80, compared=10).collect()
    joined = [p for name in ("shared_parts", "whole_strings", "shared_strings") for p in plans[name]]
    assert all("SortMergeJoin" in p and "BroadcastHashJoin" not in p for p in joined)
    assert len(plans["place_surroundings"]) == 1 and "place_surroundings" in plans["repeat_reaches"][0]
