"""Count the tokens of documents without producing their ids."""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.llm.text import take_runs
from cinerank.llm.word_join import sum_over_words, word_counts
from cinerank.storage import materialize


#: Byte-level vocabularies write a byte as its Latin-1 character if that can be seen, the others as U+0100 on.
BYTE_CHARACTERS = {b: 256 + i for i, b in enumerate([*range(33), *range(127, 161), 173])}


class WordEncoder:
    """Token ids of single words, for tokenizers that never join text across white space.

    Most words are Latin letters, perhaps with punctuation behind: such a word goes
    straight to the tokenizer's model, in lower case and as the characters that
    byte-level vocabularies use for its UTF-8 bytes.  Every other word takes the
    tokenizer's whole path, and so do all words if the two don't agree on a few
    samples.  The ids of the last ``kept`` plain words, without what is behind them, stay in memory.
    """

    PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?$%&*#)]{0,3})")

    def __init__(self, path: str, kept: int = 100_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.split = self.tokenizer.model.tokenize
        self.tail = lru_cache(4096)(self.whole)
        self.stem = lru_cache(kept)(self.model)
        self.stem_bytes = lru_cache(kept)(lambda word: _packed(self.model(word)))
        # Plain words may skip the first steps only if these give what the whole path gives.
        self.direct = all(self.whole(w) == self.model(w.lower()) for w in ("Aa", "plain", "WORDS", "Éàß", "ÿÑ")) and all(
            self.whole("Aa" + tail) == self.whole("Aa") + self.whole(tail) for tail in (",", ".", "!!", "?", ";:", "$%&", "*#)")
        )

    def whole(self, word: str) -> list[int]:
        return self.tokenizer.encode(word, add_special_tokens=False).ids

    def model(self, word: str) -> list[int]:
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(BYTE_CHARACTERS)
        return [t.id for t in self.split(word)]

    def __call__(self, word: str) -> list[int]:
        if self.direct:
            if word.isascii() and word.isalpha():
                return self.stem(word.lower())
            if plain := self.PLAIN.fullmatch(word):
                return self.stem(plain[1].lower()) + self.tail(plain[2])
        return self.whole(word)

    def encode_all(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of many different words in one array, and how many each word has.

        Gives what encoding them one by one gives, but takes plain words apart, and finds their
        different stems, for all of them at once.
        """
        parts = pc.extract_regex(words, f"^{self.PLAIN.pattern.replace('(', '(?P<stem>', 1).replace(')(', ')(?P<tail>', 1)}$")
        plain = parts.is_valid() if self.direct else pa.array(np.zeros(len(words), bool))
        stems, tails = (x.filter(plain).dictionary_encode() for x in parts.flatten())
        stems = pc.utf8_lower(stems.dictionary).take(stems.indices).dictionary_encode()
        whole = words.filter(pc.invert(plain)).to_pylist()
        pieces = [*map(self.stem_bytes, stems.dictionary.to_numpy(zero_copy_only=False))]
        n_stems = len(pieces)
        pieces += [_packed(self.tail(x)) for x in tails.dictionary.to_pylist()]
        n_parts = len(pieces)
        pieces += [_packed(self.whole(x)) for x in whole] + [b""]
        # Every word is two pieces; the second one may be empty.
        codes = np.full((len(words), 2), len(pieces) - 1)
        is_plain = plain.to_numpy(zero_copy_only=False)
        codes[is_plain, 0], codes[is_plain, 1] = stems.indices.to_numpy(), tails.indices.to_numpy() + n_stems
        codes[~is_plain, 0] = np.arange(n_parts, n_parts + len(whole))
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces)) // 4
        ids, each = take_runs(np.frombuffer(b"".join(pieces), np.uint32), lengths, codes.ravel())
        return ids, each.reshape(-1, 2).sum(axis=1)


def _packed(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 2048, frequent: int = 200_000) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row of ``docs`` (doc_id, text; null text: empty).

    Each distinct word is encoded once; its number of tokens is joined to the words
    of every document and summed.  Begin and end tokens are not added; special
    strings inside a text count as the tokenizer's default has it.  ``tokenizer_path``
    is a file of the ``tokenizers`` library, readable on every executor, whose
    pre-tokenizer never joins text across white space.  ``over_limit`` marks more
    than ``limit`` tokens.  Other columns are ignored; repeated rows stay.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = WordEncoder(tokenizer_path)
        for batch in batches:
            pieces = pa.array([len(encode(w)) for w in batch["word"].to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["word"], batch["times"], pieces], ["word", "times", "pieces"])

    words = word_counts(docs.select("text", F.lit(None).alias("learn")))
    table = materialize(words.mapInArrow(measure, "word string, times long, pieces long"), "word_pieces")
    n_tokens = F.col("pieces").cast("long")
    return sum_over_words(docs, table, ["pieces"], frequent=frequent).select(
        "doc_id", "n_bytes", n_tokens.alias("n_tokens"), (n_tokens > limit).alias("over_limit")
    )
