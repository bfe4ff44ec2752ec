"""The trie of conversations against a plain one.  All turns are made up for the tests."""

import hashlib
import random

from cinerank.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turns array<struct<role:string,text:string>>, name string, depth int"


def expected(conversations):
    members = {}
    for conv_id, turns in conversations:
        turns = tuple((r or "", t or "") for r, t in turns or ())
        for d in range(len(turns) + 1):
            members.setdefault(turns[:d], []).append((conv_id, d == len(turns)))
    lowest = lambda node: min((c for c, _ in members[node] if c is not None), default=None)
    rows = []
    for node, found in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = lambda n: sum(len(m) == len(n) + 1 and m[: len(n)] == n for m in members)
        ends = ",".join(map(str, sorted(c for c, last in found if last and c is not None)))
        rows.append((
            lowest(node), len(node), lowest(node[:-1]) if node else None, len(found), children(node), sum(not children(n) for n in below),
            sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n), hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return rows


def in_order(rows):
    return sorted(map(tuple, rows), key=repr)


def test_all_columns_equal_a_plain_trie(spark):
    chance = random.Random(5)
    turn = lambda: (chance.choice(["user", "assistant", None]), chance.choice(["hello", "how?", "", None, "日本 é"]))
    talks = [[turn() for _ in range(chance.randint(0, 4))] for _ in range(40)]
    talks += [chance.choice(talks) + [turn() for _ in range(chance.randint(0, 5))] for _ in range(40)]
    talks += [[("user", "again")] * 37, [("user", "again")] * 33 + [("user", "no")], None, [], *[[("user", "common"), ("", "x")]] * 60]
    talks += [[("a", "bc")], [("ab", "c")]]
    rows = [(i, t) for i, t in enumerate(talks)] + [(3, talks[3]), (None, talks[4]), (None, [("only", "unnamed")]), (-5, talks[6])]
    table = spark.createDataFrame([(c, t, "n", 0) for c, t in rows], SCHEMA).repartition(3)
    assert in_order(prefix_trie(table).collect()) == in_order(expected(rows))


def test_few_or_no_conversations(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
    (root,) = prefix_trie(spark.createDataFrame([(7, [], "n", 0)], SCHEMA)).collect()
    assert tuple(root) == (7, 0, None, 1, 0, 1, 0, hashlib.sha256(b"7").hexdigest())
