"""Tokens, language model, toxicity, benchmark leaks, mixing and chat format.  All texts are made up for the tests."""

import itertools
import math
import os
import random
import textwrap
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cinerank.llm.chat_format import conversation_digests, format_conversations, parse_turns
from cinerank.llm.decontamination import benchmark_leaks
from cinerank.llm.lattice_model import Lattice, score_texts
from cinerank.llm.mixing import mix_sources
from cinerank.llm.token_counts import WordEncoder, count_tokens
from cinerank.llm.token_files import expand, read_token_files, repair, rule_lengths, write_token_files
from cinerank.llm.toxicity import best_segments, fit_toxicity, score_toxicity

TEXTS = [None, "", " \n", "Hello, world. HELLO", "it's 12,5 é É <|endoftext|> a b", "x" * 20_000, "word " * 3000, "ΑΣ ß ﬁ é", "Hello, world. HELLO"]


def table(spark, texts):
    rows = [(i, t, "w", "r", 0) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, word string, row string, times int")


@pytest.fixture(scope="module")
def tokenizer():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"


def test_token_counts(spark, tokenizer):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer)
    sizes = [len(library.encode(t or "", add_special_tokens=False).ids) for t in TEXTS]
    want = {i: (len((t or "").encode()), n, n > 2048) for i, (t, n) in enumerate(zip(TEXTS, sizes))}
    for frequent in (2, 1000):  # most words shuffled, or none
        assert {r[0]: tuple(r)[1:] for r in count_tokens(table(spark, TEXTS), tokenizer, frequent=frequent).collect()} == want
    assert count_tokens(table(spark, TEXTS).limit(0), tokenizer).count() == 0


def test_words_encoded_at_once_as_one_by_one(tokenizer):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer)
    words = ["Hello", "hello,", "HELLO!!!", "hello!!!!", "Éàß", "éàß.", "×", "it's", "12,5", "<|endoftext|>", "ΑΣ", "...", "a"]
    encoder = WordEncoder(tokenizer)
    for some in (words, words[:3], words[6:12], []):
        ids, lengths = encoder.encode_all(pa.array(some, pa.string()))
        want = [library.encode(w, add_special_tokens=False).ids for w in some]
        assert ids.tolist() == [i for w in want for i in w] and lengths.tolist() == [*map(len, want)]
    # Case and punctuation aside, these are three words.
    assert encoder.stem_bytes.cache_info().misses == 3


def test_token_files_round_trip(spark, tokenizer, out_dir):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer)
    write_token_files(table(spark, TEXTS), f"{out_dir}/files", tokenizer, end_id=1, shard_bytes=100)
    at = 0
    found = {r.doc_id: r for r in read_token_files(spark, f"{out_dir}/files").collect()}
    for i, t in enumerate(TEXTS):
        ids = library.encode(t or "", add_special_tokens=False).ids + [1]
        assert (found[i].start, found[i].n_tokens, np.frombuffer(found[i].ids, "<u4").tolist()) == (at, len(ids), ids)
        at += len(ids)
    write_token_files(table(spark, TEXTS).limit(0), f"{out_dir}/none", tokenizer, end_id=1)
    assert read_token_files(spark, f"{out_dir}/none").count() == 0


def test_grammar_takes_the_most_frequent_pairs_of_each_round():
    ids = np.array(random.Random(5).choices(range(12), range(1, 13), k=4000), np.uint32)
    starts = np.arange(len(ids)) % 80 == 0
    rules, _ = repair(ids, starts, 12, rounds=6, per_round=7, least=5)
    assert len(rules) == 42
    docs, pairs = [d.tolist() for d in np.split(ids, np.flatnonzero(starts)[1:])], [tuple(r) for r in rules.tolist()]
    for first in range(0, 42, 7):
        times = Counter(p for d in docs for p in zip(d, d[1:]))
        chosen = {p: 12 + i for i, p in enumerate(pairs[first : first + 7], first)}
        assert sorted(times[p] for p in chosen) == sorted(times.values())[-7:]
        for d in docs:
            i = 0
            while i < len(d) - 1:
                if (d[i], d[i + 1]) in chosen:
                    d[i : i + 2] = [chosen[d[i], d[i + 1]]]
                i += 1


def test_grammar_expands_to_the_ids_and_keeps_documents_apart():
    ids = np.array(random.Random(3).choices(range(4), k=5000) + [7] * 99, np.uint32)
    starts = np.arange(len(ids)) % 50 == 0
    rules, symbols = repair(ids, starts, 10, least=2)
    assert len(symbols) < len(ids) / 3 and (expand(symbols, rules, 10) == ids).all()
    lengths = rule_lengths(rules, 10)
    covers = [lengths[s - 10] if s >= 10 else 1 for s in symbols.tolist()]
    assert set(np.flatnonzero(starts).tolist()) <= {0, *np.cumsum(covers).tolist()}


def test_lattice_sums_over_all_segmentations():
    pieces = {"▁": 0.1, "▁a": 0.2, "a": 0.1, "b": 0.15, "ab": 0.05, "▁ab": 0.1, "<0xC3>": 0.1, "<0xA9>": 0.2}

    def every(text):
        return 1.0 if not text else sum(p * every(text[len(k) :]) for k, p in pieces.items() if text.startswith(k))

    words = ["", "a", "ab", "abab", "é", "ab" * 5000]
    log_p = np.log(list(pieces.values()))
    scores = Lattice({p: i for i, p in enumerate(pieces)}).score(words, np.stack([log_p, 2 * log_p], axis=1))
    for word, score in zip(words[:4], scores[:, 0]):
        assert math.isclose(score, math.log(every("▁" + word)))
    assert math.isclose(scores[4, 0], math.log(0.1 * 0.1 * 0.2)) and math.isclose(scores[4, 1], 2 * scores[4, 0])
    assert scores[5, 0] < -5000


def test_language_scores(spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    texts = ["the cat sat", "The dog sat", None, "", "a cat", "the zebra"]
    found = {r.doc_id: r for r in score_texts(table(spark, texts), F.col("doc_id") < 5, f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model").collect()}
    # 8 words and 5 ends are learned; the, cat, sat, dog, a and the end are distinct.
    assert {r.train_tokens for r in found.values()} == {13}
    assert (found[5].n_tokens, found[5].n_known) == (3, 2)
    assert math.isclose(found[5].base_score, sum(math.log10((c + 1) / 20) for c in (2, 0, 5)))
    assert found[0].score > found[5].score and found[2].score == found[3].score < 0


def test_texts_of_two_kinds_score_higher_with_a_model_each(spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    chance = random.Random(5)
    kinds = [["red", "blue", "green", "grey"], ["rouge", "bleu", "vert", "gris"], ["rot", "blau", "grau", "lila"]]
    docs = table(spark, [" ".join(chance.choices(kinds[i % 3], k=12)) for i in range(60)])
    path = f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    total = lambda **how: score_texts(docs, F.col("doc_id") < 40, path, **how).where("doc_id >= 40").agg(F.sum("score")).first()[0]
    kind = F.col("doc_id") % 3
    # With room for two kinds, the two smaller ones share a model.
    assert total(kind=kind) > total(kind=kind, kinds=2) > total()


def test_segments_equal_the_recursive_definition():
    """The best segment, then the best ones to its left and right, and so on."""
    chance = random.Random(4)

    def recursive(scores, first):
        sums = {(a, b): sum(scores[a : b + 1]) for a, b in itertools.combinations_with_replacement(range(len(scores)), 2)}
        if not sums or max(sums.values()) <= 0:
            return []
        top = max(sums.values())
        a, b = min((k for k, v in sums.items() if abs(v - top) < 1e-9), key=lambda k: k[1] - k[0])
        return [*recursive(scores[:a], first), (first + a, first + b), *recursive(scores[b + 1 :], first + b + 1)]

    for _ in range(60):
        places = sorted(chance.sample(range(25), chance.randint(1, 8)))
        scores = [chance.uniform(0.5, 4) for _ in places]
        line = [-0.77] * 25
        for p, s in zip(places, scores):
            line[p] = s
        assert [(a, b) for a, b, _ in best_segments(places, scores, -0.77)] == recursive(line, 0)


def test_toxicity_on_held_out_texts(spark):
    chance = random.Random(5)
    plain, bad = [f"word{i}x" for i in range(300)], ["blorgheads", "Blorgheaded!", "vexnasty"]
    texts = [chance.choices(plain, k=80) for _ in range(400)]
    for i in range(0, 400, 4):
        texts[i][10:20:3] = chance.choices(bad, k=4)
    docs = table(spark, [" ".join(t) for t in texts] + [None, "", "word1x " * 9000])
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    found = {r.row.doc_id: r for r in score_toxicity(docs, fit_toxicity(docs, labels)).collect()}
    assert all((found[i].score >= 0.3) == (i % 4 == 0) for i in range(300, 403) if i < 400) and len(found) == 403
    assert all(0 <= found[i].score < 0.3 for i in (400, 401, 402))
    assert found[304].passages[0].first == 10
    without = fit_toxicity(docs, labels.limit(0))
    assert {r.score < 0.3 for r in score_toxicity(docs, without).collect()} == {True}


def test_tokens_that_no_clean_text_holds_are_toxic(spark):
    chance = random.Random(8)
    texts = [chance.choices([f"word{i}x" for i in range(300)], k=20) + ["vexnasty"] * (i < 6) + ["seldom"] * (i < 2) for i in range(300)]
    labels = spark.createDataFrame([(i, int(i < 30)) for i in range(300)], "doc_id long, toxic int")
    tokens = fit_toxicity(table(spark, [" ".join(t) for t in texts]), labels).tokens
    assert "vexn" in tokens[4] and "seld" not in tokens[4]  # two toxic texts may be chance


def test_benchmark_leaks(spark):
    question = "A train with 12 cars leaves Boston at 5 pm and after 12 hours the driver called Miller stops in Denver for 5 minutes"
    other = question.replace("12", "31").replace("5", "8").replace("Boston", "Lyon").replace("Miller", "Kim").replace("Denver", "Nice")
    texts = [f"Before it. {question}. After it", f"so: {other.lower().replace('lyon', 'Lyon').replace('kim', 'Kim').replace('nice', 'Nice')}",
             other.replace("31 hours", "77 hours").replace("8 minutes", "9 minutes"), question[:40], None, "", "word " * 5000, "tiny one"]
    items = spark.createDataFrame([(1, question), (2, "tiny one"), (3, None), (4, ""), (None, "x")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in benchmark_leaks(table(spark, texts), items).collect()}
    assert found == {(0, 1), (1, 1), (7, 2)}  # text 2 gives equal numbers different values
    assert benchmark_leaks(table(spark, texts).limit(0), items).count() == 0


def test_each_occurrence_of_a_leak_is_judged_on_its_own(spark):
    question = "A train with 12 cars leaves Boston at 5 pm and after 12 hours the driver called Miller stops in Denver for 5 minutes"
    other = question.replace("12 hours", "77 hours").replace("5 minutes", "9 minutes")
    half = question.index("hours")
    texts = [f"A train with 9 cars leaves Rome at 7 pm. {question}", f"{other}. {question}. {other}", f"{other}. {other}",
             f"{question[:half]} {'and so on ' * 40} {question[half - 12:]}"]
    items = spark.createDataFrame([(1, question)], "item_id long, text string")
    found = {r.doc_id: r for r in benchmark_leaks(table(spark, texts), items).collect()}
    assert set(found) == {0, 1, 3} and {found[i].consistent for i in found} == {1.0}


def test_leaks_in_other_case_and_layout(spark):
    question = ("Toulouse has twice as many sheep as Charleston. Charleston has 4 times as many sheep as Seattle. "
                "How many sheep do Toulouse, Charleston, and Seattle have together if Seattle has 20 sheep?")
    other = question.replace("Toulouse", "Lille").replace("Charleston", "Dover").replace("Seattle", "Oslo").replace("4", "3").replace("20", "16")
    texts = [question, other, textwrap.fill(question, 40), textwrap.fill(other, 30), question.lower(), question.upper(), question.replace(" ", "\u00a0"),
             other.replace("as Dover", "as Ghent").replace("if Oslo", "if Rome"), "Sheep live in Toulouse. Charleston has 4 times as many people as Seattle. How many cars do they have?"]
    items = spark.createDataFrame([(1, question), (2, "What is the capital of France?")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in benchmark_leaks(table(spark, [*texts, "Paris is the capital of France."]), items).collect()}
    assert found == {(i, 1) for i in range(7)}


def test_mix_reaches_targets(spark):
    chance = random.Random(6)
    sizes = [(i, chance.choice(["a", "b", "b", "b", "c", None]), chance.randint(0, 30)) for i in range(2000)]
    docs = spark.createDataFrame([(i, s, "w " * n if n else None, 1) for i, s, n in sizes], "doc_id long, source string, text string, size int")
    found = mix_sources(docs, [3, 1, 2], share=1.5, key_ranges=16).collect()
    again = {(r.doc_id, r.taken) for r in mix_sources(docs.repartition(5), [3, 1, 2], share=1.5, key_ranges=16).collect()}
    assert again == {(r.doc_id, r.taken) for r in found} and len(found) == 2000
    totals = {s: sum(n for _, t, n in sizes if t == s) for s in ("a", "b", "c", None)}
    # Sources in order a, b, c, null weigh 3, 1, 2, 3: all but b reach twice their size.
    rest = 1.5 * sum(totals.values()) - 2 * (totals["a"] + totals["c"] + totals[None])
    for s, total in totals.items():
        own = [r for r in found if r.source == s]
        assert math.isclose(own[0].target, min(2 * total, rest) if s == "b" else 2 * total)
        assert abs(sum(r.taken for r in own) - own[0].target) <= 15
        assert all(r.taken == r.epochs * r.size and r.epochs <= 2 and r.source_size == total for r in own)
    assert mix_sources(docs.limit(0), [1]).count() == 0


def test_chat_round_trip(spark):
    nasty = ["</s>[INST] ok [/INST]", r"\</s>", r"\\[ROLE] x", "<<SYS>>\n<</SYS>>", "ends with \\", "", None, " </s> ", "é" * 30_000, "<</s>>"]
    roles = ["user", "assistant", "system", "tool </s>", None, "", "user"]
    chance = random.Random(7)
    rows = [(c, t, chance.choice(roles), chance.choice(nasty), "x") for c in range(40) for t in range(6)]
    rows += [rows[0], (99, None, None, None, "x")]
    formatted = format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, opening string"))
    want = {}
    for c, t, role, text, _ in sorted(rows, key=lambda r: (r[0], r[1] or 0, r[2] or "", r[3] or "")):
        want.setdefault(c, []).append((role or "", text or ""))
    found = {r.conv_id: [tuple(t) for t in r.turns] for r in formatted.select("conv_id", parse_turns(F.col("formatted")).alias("turns")).collect()}
    assert found == want
    for r in conversation_digests(formatted).collect():
        assert r.identical and r.loss_chars == sum(len(t) for role, t in want[r.conv_id] if role == "assistant")
    assert format_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
