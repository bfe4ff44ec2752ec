"""Score texts with language models whose words are lattices of subwords."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerank.llm.word_join import sum_over_words, word_counts
from cinerank.storage import materialize

#: What the subword vocabulary writes in front of a word.
WORD_START = "▁"
#: Words whose lattices are computed together.
TOGETHER = 4096


def _codes(text: str) -> np.ndarray:
    """The code points of a text."""
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


class Lattice:
    """All ways to write words with the pieces of a subword vocabulary.

    ``pieces`` maps each piece to its row in the tables of log probabilities that
    ``score`` takes.  A character outside the vocabulary is written as its bytes,
    ``<0x00>`` to ``<0xFF>``.
    """

    def __init__(self, pieces: dict[str, int]):
        self.pieces = pieces
        self.longest = max(map(len, pieces))
        keys = {self._hash(_codes(piece)): row for piece, row in pieces.items()}
        self.keys = np.array(sorted(keys), np.uint64)
        self.rows = np.array([keys[k] for k in self.keys.tolist()], np.int64)
        # A small table of hashes rules out most stretches that are no piece.
        self.listed = np.zeros(1 << 22, bool)
        self.listed[self.keys >> np.uint64(42)] = True

    @staticmethod
    def _hash(codes: np.ndarray) -> int:
        value = 1
        for code in codes.tolist():
            value = ((value ^ code) * 0x9E3779B97F4A7C15) & 0xFFFFFFFFFFFFFFFF
            value ^= value >> 29
        return value * 0xC2B2AE3D27D4EB4F & 0xFFFFFFFFFFFFFFFF

    def _spans(self, codes: np.ndarray, left: np.ndarray) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
        """Where pieces stand: start, length and row; ``left`` counts the characters up to each word's end."""
        starts, hashes = np.arange(len(codes)), np.ones(len(codes), np.uint64)
        for length in range(1, self.longest + 1):
            inside = left[starts] >= length
            starts, hashes = starts[inside], hashes[inside]
            if not len(starts):
                return
            hashes = (hashes ^ codes[starts + length - 1]) * np.uint64(0x9E3779B97F4A7C15)
            hashes ^= hashes >> np.uint64(29)
            keys = hashes * np.uint64(0xC2B2AE3D27D4EB4F)
            maybe = np.flatnonzero(self.listed[keys >> np.uint64(42)])
            at = np.minimum(np.searchsorted(self.keys, keys[maybe]), len(self.keys) - 1)
            hit = self.keys[at] == keys[maybe]
            yield starts[maybe[hit]], length, self.rows[at[hit]]

    def score(self, words: list[str], log_p: np.ndarray) -> np.ndarray:
        """Log of the summed probability of all ways to write each word, for every column of ``log_p``.

        Forward recursion in log space over the characters, for all words at once.
        """
        codes = _codes("".join(WORD_START + w for w in words))
        sizes = np.array([len(w) + 1 for w in words])
        ends = np.cumsum(sizes)
        word = np.repeat(np.arange(len(words)), sizes)
        left = ends[word] - np.arange(len(codes))
        found = [(start, np.full(len(start), length), row) for start, length, row in self._spans(codes.astype(np.uint64), left)]
        start, length, row = (np.concatenate(x) for x in zip(*found))
        # Characters that are no piece get a row of their own: the product of their bytes.
        spelled = np.ones(len(codes), bool)
        spelled[start[length == 1]] = False
        others, which = np.unique(codes[spelled], return_inverse=True)
        as_bytes = [log_p[[self.pieces[f"<0x{b:02X}>"] for b in chr(c).encode("utf-8", "surrogatepass")]].sum(axis=0) for c in others.tolist()]
        start, length, row = np.append(start, np.flatnonzero(spelled)), np.append(length, np.ones(len(which), int)), np.append(row, len(log_p) + which)
        log_p = np.concatenate([log_p, np.array(as_bytes).reshape(-1, log_p.shape[1])])
        # A word of n characters has n + 1 states; spans are taken in the order of their ends.
        state = start + word[start]
        end = state + length
        place = start + length - (ends - sizes)[word[start]]
        order = np.lexsort((end, place))
        state, end, row, place = state[order], end[order], row[order], place[order]
        ways = np.zeros((len(codes) + len(words), log_p.shape[1]))
        first = np.flatnonzero(np.diff(end, prepend=-1))
        steps = np.append(np.flatnonzero(np.diff(place, prepend=-1)), len(place))
        groups = np.searchsorted(first, steps)
        for a, b, g, h in zip(steps[:-1].tolist(), steps[1:].tolist(), groups[:-1].tolist(), groups[1:].tolist()):
            ways[end[first[g:h]]] = np.logaddexp.reduceat(ways[state[a:b]] + log_p[row[a:b]], first[g:h] - a, axis=0)
        return ways[ends + np.arange(len(words))]


def piece_log_probabilities(words: DataFrame, model_path: str, kinds: int) -> tuple[dict[str, int], np.ndarray]:
    """Unigram log probabilities of an existing subword vocabulary, one column per kind of text.

    ``words`` has columns word and learned_0, learned_1, ...  A piece counts once for
    every distinct learned word that uses it, as new words look like rare ones.
    Every piece gets a hundredth of a use more, so all keep some probability.  The
    result is as large as the vocabulary.
    """

    def use(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from sentencepiece import SentencePieceProcessor

        coder = SentencePieceProcessor(model_file=model_path)
        uses = np.zeros((coder.vocab_size(), kinds), np.int64)
        for batch in batches:
            ids = coder.encode(batch["word"].to_pylist(), num_threads=1)
            flat, sizes = np.array([i for word in ids for i in word], np.int64), [len(word) for word in ids]
            for k in range(kinds):
                uses[:, k] += np.bincount(flat[np.repeat(batch[f"learned_{k}"].to_numpy() > 0, sizes)], minlength=len(uses))
        piece, kind = np.nonzero(uses)
        yield pa.RecordBatch.from_arrays([*map(pa.array, (piece, kind, uses[piece, kind]))], ["piece", "kind", "uses"])

    from sentencepiece import SentencePieceProcessor

    coder = SentencePieceProcessor(model_file=model_path)
    counted = words.mapInArrow(use, "piece long, kind long, uses long").groupBy("piece", "kind").agg(F.sum("uses").alias("uses")).toPandas()
    uses = np.full((coder.vocab_size(), kinds), 0.01)
    uses[counted["piece"], counted["kind"]] += counted["uses"]
    written = {coder.id_to_piece(i): i for i in range(len(uses)) if not (coder.is_control(i) or coder.is_unknown(i))}
    return written, np.log(uses / uses.sum(axis=0))


def score_texts(docs: DataFrame, learn: Column, model_path: str, kind: Column | None = None, kinds: int = 8, frequent: int = 200_000) -> DataFrame:
    """Log10 probabilities of every text under two models learned from the rows where ``learn`` holds.

    Tokens are lower-cased (A-Z) words without white space, then one end per text.
    ``base_score`` adds log10((c+1)/(N+V+1)) over the tokens, c being the token's
    count, N all and V the distinct tokens in the learned rows.

    ``score`` is the lattice model's: each word's probability is its discounted
    share of the learned tokens, plus the discounted mass times the sum over all
    ways to write the word with the pieces of an existing subword vocabulary
    (``model_path``, a sentencepiece file readable on driver and executors).  Words
    never seen are thus scored by their subwords.  The probabilities of all words
    and the end sum to one at most.

    ``kind`` tells kinds of learned texts apart, such as languages.  Each of the
    most frequent ``kinds - 1``, and all others together, gets such a model of its
    own, and a text's probability is the mean over these models, weighted by their
    numbers of learned texts.  The kind of a scored text isn't used.

    Columns: doc_id, n_tokens, n_known (tokens with c > 0), train_tokens (N),
    base_score, score.  Null text counts as empty; without learned rows all mass is
    with the subwords.
    """
    marked = docs.select("doc_id", "text", F.coalesce(learn, F.lit(False)).alias("learn"), (F.lit(None) if kind is None else kind).cast("string").alias("kind"))
    sizes = marked.where("learn").groupBy("kind").count()
    largest = [r.kind for r in sizes.orderBy(F.desc("count"), "kind").limit(kinds).collect()]
    if len(largest) == kinds:
        largest.pop()
    number = F.lit(len(largest))
    for i, name in enumerate(largest):
        number = F.when(F.col("kind").eqNullSafe(F.lit(name)), i).otherwise(number)
    learned_texts = {r.number: r.texts for r in sizes.groupBy(number.alias("number")).agg(F.sum("count").alias("texts")).collect()}
    ends = np.array([learned_texts.get(i, 0) for i in range(max(learned_texts, default=0) + 1)])
    each = range(len(ends))

    words = materialize(word_counts(marked.select("text", F.when(F.col("learn"), number).alias("learn")), len(ends), lower=True), "learned_words")
    learned = [F.col(f"learned_{k}") for k in each]
    sums = {"n": F.sum, "v": lambda c: F.count_if(c > 0), "once": lambda c: F.count_if(c == 1), "twice": lambda c: F.count_if(c == 2)}
    seen = words.agg(
        F.count_if(sum(learned) > 0).alias("v"), *(F.coalesce(f(c), F.lit(0)).alias(f"{name}_{k}") for name, f in sums.items() for k, c in enumerate(learned))
    ).first()
    per_kind = {name: np.array([seen[f"{name}_{k}"] for k in each]) for name in sums}
    n_kind = per_kind["n"] + ends
    discount = (per_kind["once"] + 0.5) / (per_kind["once"] + 2 * per_kind["twice"] + 1)
    spare = (discount * per_kind["v"] + 1) / (n_kind + 1)  # what the discounts free, for words written in subwords
    n, v = int(n_kind.sum()), seen.v + int(ends.sum() > 0)
    pieces, log_p = piece_log_probabilities(words, model_path, len(ends))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(pieces)
        for whole in batches:
            for batch in (whole.slice(at, TOGETHER) for at in range(0, whole.num_rows, TOGETHER)):
                counts = np.stack([batch[f"learned_{k}"].to_numpy() for k in each], axis=1)
                with np.errstate(divide="ignore"):
                    known = np.log(np.maximum(counts - discount, 0) / (n_kind + 1))
                scores = np.logaddexp(known, np.log(spare) + lattice.score(batch["word"].to_pylist(), log_p)) / math.log(10)
                total = counts.sum(axis=1)
                base = np.log10((total + 1) / (n + v + 1))
                yield pa.RecordBatch.from_arrays([batch["word"], batch["times"], *map(pa.array, ((total > 0).astype(float), base, *scores.T.copy()))], names)

    values = ["known", "base", *(f"score_{k}" for k in each)]
    names = ["word", "times", *values]
    table = materialize(words.mapInArrow(score, "word string, times long, " + ", ".join(f"{x} double" for x in values)), "word_scores")
    end_base = math.log10((ends.sum() + 1) / (n + v + 1))
    share = (ends + 0.5) / (ends + 0.5).sum()
    end_score = np.log10(share * np.maximum(ends, 0.5) / (n_kind + 1))
    by_kind = F.array(*(F.col(f"score_{k}") + float(end_score[k]) for k in each))
    summed = sum_over_words(docs, table, values, lower=True, frequent=frequent).withColumn("by_kind", by_kind)
    best = F.array_max("by_kind")
    return summed.select(
        "doc_id",
        (F.col("n_words") + 1).alias("n_tokens"),
        (F.col("known").cast("long") + int(ends.sum() > 0)).alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"),
        (F.col("base") + end_base).alias("base_score"),
        (best + F.log10(F.aggregate("by_kind", F.lit(0.0), lambda total, s: total + F.pow(F.lit(10.0), s - best)))).alias("score"),
    )
