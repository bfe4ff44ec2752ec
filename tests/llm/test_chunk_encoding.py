"""Chunked encoding against the tokenizer's own, and the way back.  All texts are made up for the tests."""

import os
import random

import numpy as np
import pytest

from cinerank.llm.chunk_encoding import decode_ids, encode_texts

tokenizers = pytest.importorskip("tokenizers")


@pytest.fixture(scope="module")
def path():
    return f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"


def some_texts():
    chance = random.Random(3)
    words = ["it's", " we'LL", "Écoles", "日本 語", "x ", " ", "　 y", "  ", "\n\n ", "\t", "<|endoftext|>", " 12 ", "7.5%", "...", "!?", "naïve ", "😀", "the", " cat ", "\x85 a", "\x1c b", "é "]
    make = lambda n: "".join(chance.choice(words) + chance.choice(["", " ", " "]) for _ in range(n))
    shared = [make(60) for _ in range(8)]
    texts = ["".join(chance.choice([chance.choice(shared), make(chance.randint(0, 30))]) for _ in range(chance.randint(0, 6))) for _ in range(150)]
    return texts + [None, "", " ", "é ", "a" * 20_000, "a" * 20_000, "b c " * 9_000, *texts[:20], "<|endoftext|>", "\x00 \x00"]


@pytest.mark.parametrize("size, bits", [(64, 1 << 20), (256, 64), (512, 1 << 26)])
def test_ids_and_texts_are_those_of_the_tokenizer(spark, path, size, bits):
    own = tokenizers.Tokenizer.from_file(path)
    texts = some_texts()
    rows = spark.createDataFrame([(i % 170 or None, t, "r", 0) for i, t in enumerate(texts)], "doc_id long, text string, row string, chunk int").repartition(3)
    found = decode_ids(encode_texts(rows, path, size, bits), path).collect()
    key = lambda r: (r[0] is None, r[0] or 0, r[2])
    want = []
    for i, t in enumerate(texts):
        ids = own.encode(t or "", add_special_tokens=False).ids
        want.append((i % 170 or None, np.array(ids, "<u4").tobytes(), own.decode(ids, skip_special_tokens=False)))
    assert sorted(((r.doc_id, bytes(r.ids), r.text) for r in found), key=key) == sorted(want, key=key)


def test_ids_that_form_no_text(spark, path):
    own = tokenizers.Tokenizer.from_file(path)
    chance = random.Random(4)
    ids = [[chance.randrange(50257) for _ in range(n)] for n in (0, 1, 5, 300)]
    ids += [[chance.randrange(256) for _ in range(400)]]
    rows = spark.createDataFrame([(i, bytearray(np.array(x, "<u4").tobytes())) for i, x in enumerate(ids)], "doc_id long, ids binary")
    assert {r.doc_id: r.text for r in decode_ids(rows, path).collect()} == {i: own.decode(x, skip_special_tokens=False) for i, x in enumerate(ids)}


def test_no_documents(spark, path):
    assert decode_ids(encode_texts(spark.createDataFrame([], "doc_id long, text string"), path), path).count() == 0
