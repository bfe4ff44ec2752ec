"""What each stage of the corpus pipeline keeps.  All documents are made up for the tests."""

import os
import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", s, len(t or "")) for i, t, s in rows], COLUMNS)


def prose(chance, n=60):
    return " ".join(chance.choice("river stone green walk letter window morning paper quiet road seven garden table".split()) for _ in range(n))


def test_toxic_documents_go(spark, tmp_path):
    chance = random.Random(1)
    rude = lambda: prose(chance, 20) + " grobnik vellish grobnik snarfle " + prose(chance, 10)  # invented slurs
    rows = [(i, rude() if i % 4 == 0 else prose(chance), "a") for i in range(400)] + [(1000, rude(), "b"), (1001, prose(chance), "b"), (1002, None, "b"), (None, "", "b")]
    labels = [(i, 1, int(i % 4 == 0)) for i in range(400)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = {r.doc_id for r in corpus_pipeline.drop_toxic(spark, documents(spark, rows), str(tmp_path)).collect()}
    assert kept == {i for i in range(400) if i % 4} | {1001, 1002, None}


def test_one_of_each_group_of_near_copies_stays(spark, tmp_path):
    chance = random.Random(2)
    texts = [" ".join(str(chance.randrange(10**6)) for _ in range(300)) for _ in range(6)]
    rows = [(i, t, "a") for i, t in enumerate(texts)] + [(10 + i, texts[2], "b") for i in range(5)] + [(20, texts[3].replace(" ", "  "), "b")]
    kept = sorted(r.doc_id for r in corpus_pipeline.drop_near_copies(spark, documents(spark, rows), str(tmp_path)).collect())
    assert kept == list(range(6))


def test_documents_with_benchmark_items_go(spark, tmp_path):
    chance = random.Random(3)
    item = "A farmer named Odile sells 14 melons at the Karsk market before noon and 9 more in the evening, how many melons remain of 40?"
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(1, prose(chance), "a"), (2, f"{prose(chance)} {item} {prose(chance)}", "a"), (3, item.upper(), "a"), (4, None, "a"), (5, "melons at the market", "a")]
    assert sorted(r.doc_id for r in corpus_pipeline.drop_leaks(spark, documents(spark, rows), str(tmp_path)).collect()) == [1, 4, 5]


def test_mixed_documents_follow_their_sources_targets(spark, tmp_path):
    chance = random.Random(4)
    spark.createDataFrame([(1, None, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    rows = [(i, prose(chance, 20), "abc"[i % 3]) for i in range(300)]
    mixed = [r.source for r in corpus_pipeline.mix(spark, documents(spark, rows), str(tmp_path)).collect()]
    # Weights 3, 1, 2 share 450 documents; a source gives at most twice what it has, the others the rest.
    assert all(abs(mixed.count(source) - target) <= 2 for source, target in {"a": 200, "b": 83, "c": 167}.items())


def test_token_files_hold_every_document(spark, tmp_path):
    tokenizers = pytest.importorskip("tokenizers")
    chance = random.Random(5)
    rows = [(i, prose(chance, i), "a") for i in range(30)] + [(99, None, "a")]
    own = tokenizers.Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    found = {r.doc_id: r.n_tokens for r in corpus_pipeline.write_tokens(spark, documents(spark, rows), str(tmp_path)).collect()}
    assert found == {i: len(own.encode(t or "", add_special_tokens=False).ids) + 1 for i, t, _ in rows}
