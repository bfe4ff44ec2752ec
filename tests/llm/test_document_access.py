"""Single documents and stretches of token files against the whole files.  All texts are made up for the tests."""

import os
import random

import numpy as np
import pytest

from cinerank.llm.token_files import expand_stretch, read_documents, read_token_files, repair, rule_lengths, write_token_files


def test_every_stretch_of_a_grammar():
    ids = np.array(random.Random(5).choices(range(3), k=300), np.uint32)
    rules, symbols = repair(ids, np.zeros(len(ids), bool), 10, least=2)
    lengths = rule_lengths(rules, 10)
    for first in range(0, 303, 7):
        for count in (0, 1, 2, 5, 64, 1000):
            assert expand_stretch(symbols, rules, lengths, 10, first, count).tolist() == ids[first : first + count].tolist()


def test_requested_documents(spark, out_dir):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    chance = random.Random(6)
    texts = [(i, " ".join(chance.choices(["one", "two", "three", "unusual"], k=chance.randint(0, 80)))) for i in range(0, 400, 2)]
    texts += [(6, "the same id again"), (None, "no id"), (398, None), (-4, "below zero")]
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(5)
    write_token_files(docs, f"{out_dir}/files", f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", end_id=1, shard_bytes=2000)
    whole = read_token_files(spark, f"{out_dir}/files").collect()
    key = lambda r: (r.doc_id, r.start)
    asked = [6, 398, 200, -4, 7, 1 << 40]
    want = sorted((r for r in whole if r.doc_id in asked), key=key)
    assert len(want) == 6
    assert sorted(read_documents(spark, f"{out_dir}/files", asked).collect(), key=key) == want
    part = sorted(read_documents(spark, f"{out_dir}/files", asked, first=2, count=3).collect(), key=key)
    assert [(r.doc_id, r.n_tokens, bytes(r.ids)) for r in part] == [(r.doc_id, len(r.ids[8:20]) // 4, bytes(r.ids[8:20])) for r in want]
    assert all(p.start == w.start + min(2, w.n_tokens) for p, w in zip(part, want))
    assert read_documents(spark, f"{out_dir}/files", []).count() == 0
