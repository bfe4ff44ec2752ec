"""Target resampling against a plain version.  All texts are made up for the tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from cinerank.llm.target_resampling import resample_to_target


def features(text, longest):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return len(words), [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def expected(docs, target, percent, longest, buckets, least):
    bucket = lambda f: zlib.crc32(f.encode()) % buckets
    s, t = (Counter(bucket(f) for text in texts for f in features(text, longest)[1]) for texts in ([x for _, x in docs], target))
    all_s, all_t = sum(s.values()), sum(t.values())
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (all_s + buckets) / ((s[b] + 1) * (all_t + buckets))))
    rows = []
    for doc, text in docs:
        n, found = features(text, longest)
        h = int(hashlib.sha256(f"2024:{'' if doc is None else doc}".encode()).hexdigest()[:8], 16)
        weight = sum(gain(bucket(f)) for f in found)
        rows.append([doc, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None, n])
    able = sorted((r for r in rows if r[5] >= least), key=lambda r: (-r[3], r[0] is not None, r[0] or 0, r[1]))
    for rank, row in enumerate(able[: len(able) * percent // 100], 1):
        row[4] = rank
    return rows


@pytest.mark.parametrize("longest", [1, 3])
def test_weights_scores_and_ranks(spark, longest):
    chance = random.Random(longest)
    words = ["Apple", "apple,pie", "ÉCOLE", "x1", "don't", "--", "naïve", "日本", "tab\tbed", "nul\0l", "a b", "7.5", "z"]
    texts = [" ".join(chance.choices(words, k=chance.randint(0, 60))) for _ in range(120)] + [None, "", " \n", "word " * 30_000]
    docs = [(i, t) for i, t in enumerate(texts)] + [(3, texts[3]), (3, texts[3]), (None, texts[5])]
    target = ["apple pie apple", None, "", "7 5 naïve x1"]
    rows = spark.createDataFrame([(i, t, 9, "r") for i, t in docs], "doc_id long, text string, rank int, behind string")
    wanted = spark.createDataFrame([(t, "q") for t in target], "text string, bucket string")
    found = resample_to_target(rows, wanted, percent=40, longest=longest, buckets=300, least_words=8)
    want = [tuple(r[:5]) for r in expected(docs, target, 40, longest, 300, 8)]
    key = lambda r: tuple((x is None, x or 0) for x in r)
    assert sorted((tuple(r) for r in found.collect()), key=key) == sorted(want, key=key)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert resample_to_target(none, none).count() == 0
    one = resample_to_target(spark.createDataFrame([(1, "some words " * 20)], "doc_id long, text string"), none, percent=100).collect()
    assert [(r.n_features, r.rank) for r in one] == [(40, 1)]
