"""Byte-level BPE ids of whole texts, with chunks that documents share encoded once, and back to text."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.llm.text import slices
from cinerank.llm.token_counts import BYTE_CHARACTERS
from cinerank.storage import materialize

#: UTF-8 bytes of the white space outside ASCII, as numbers of their last two or three bytes.
WIDE_SPACES = [int.from_bytes(chr(c).encode(), "big") for c in (0x85, 0xA0, 0x1680, 0x180E, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]

#: How byte-level vocabularies write a blank.
BLANK = chr(BYTE_CHARACTERS[32])

#: Distinct parts of words whose ids a task keeps.
KEPT_PARTS = 250_000


def safe_breaks(data: np.ndarray) -> np.ndarray:
    """Places of blanks and line feeds that follow something other than white space.

    Byte-level tokenizers always start a token there, whatever stands on either
    side, so texts may be encoded in parts that meet at such places.
    """
    places = np.flatnonzero((data[1:] == 32) | (data[1:] == 10)) + 1
    places = places[data[places - 1] > 32]
    before = lambda n: data[np.maximum(places - n, 0)].astype(np.uint32)
    two = before(1) | before(2) << 8
    return places[~(np.isin(two, WIDE_SPACES) | np.isin(two | before(3) << 16, WIDE_SPACES))]


def chunk_cuts(data: np.ndarray, size: int, window: int = 32) -> np.ndarray:
    """Places where the rolling hash of the ``window`` bytes before is a multiple of ``size``.

    Equal stretches are cut at equal places, ``size`` bytes apart on average, whatever stands around them.
    """
    if len(data) < window:
        return np.empty(0, np.int64)
    hashes = data.astype(np.uint32) * np.uint32(0x9E3779B1) + np.uint32(1)
    done = 1
    while done < window:
        hashes = hashes[:-done] * np.uint32(0x85EBCA6B) + hashes[done:]
        hashes ^= hashes >> np.uint32(15)
        done *= 2
    return np.flatnonzero(hashes % np.uint32(size) == 0) + window


def either(places: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """All of both places in order; ``edges`` reach from 0 to the end."""
    marked = np.zeros(edges[-1] + 1, bool)
    marked[places] = marked[edges] = True
    return np.flatnonzero(marked)


def chunks(texts: pa.Array, size: int) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Chunks of all texts, reduced to what lies between their outermost safe breaks.

    Returns the texts' joined bytes, where each text starts (and the last one ends), where
    words start (at breaks and where texts do), and the start and stop of each chunk.
    Chunks of less than a quarter of ``size`` are left out.
    """
    edges = np.concatenate([[0], np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)])
    data = "".join(texts.to_pylist()).encode()
    array = np.frombuffer(data, np.uint8)
    words = either(safe_breaks(array), edges)
    cuts = either(chunk_cuts(array, size), edges)
    # A chunk starts at the first break behind its cut and stops at the last one before the next.
    starts = words[np.searchsorted(words, cuts[:-1], "left")]
    stops = words[np.searchsorted(words, cuts[1:], "right") - 1]
    long = stops - starts >= size // 4
    return data, edges, words, starts[long], stops[long]


def chunk_keys(data: bytes, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each chunk."""
    from xxhash import xxh3_64_intdigest

    view = memoryview(data)
    return np.array([xxh3_64_intdigest(view[a:b]) for a, b in zip(starts.tolist(), stops.tolist())], np.uint64)


class ByteEncoder:
    """Ids of single words (UTF-8 bytes, perhaps with white space in front) under a byte-level tokenizer.

    Words of ASCII characters and accented Latin letters are split here as the tokenizer
    splits them, and each distinct part goes straight to its model.  Words with other
    characters, or with what may begin a special token, take the tokenizer's whole path.
    """

    LETTER = rb"(?:[A-Za-z]|\xC3[\x80-\x96\x98-\xB6\xB8-\xBF])"
    SIMPLE = re.compile(rb"(?:<(?!\|)|[\t-\r -;=-~]|" + LETTER + rb")+")
    PARTS = re.compile(rb"'(?:s|t|re|ve|m|ll|d)| ?" + LETTER + rb"+| ?[0-9]+| ?[!-/:-@\[-`{-~]+|\s+(?!\S)|\s+")

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.kind = np.dtype(np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32).newbyteorder("<")
        self.kept: dict[bytes, bytes] = {}
        # The short way is taken only if it gives what the whole path gives.
        samples = ("it's we'LL 'tis", " a1b2 -- x_y", "\n\n  É.\t ß?!\r\n", "(\"Ab\") <b>,;", "0.5% 's' ")
        self.direct = all(b"".join(map(self.model, self.PARTS.findall(s.encode()))) == self.whole(s.encode()) for s in samples)

    def packed(self, ids: list[int]) -> bytes:
        return np.array(ids, self.kind).tobytes()

    def whole(self, word: bytes) -> bytes:
        return self.packed(self.tokenizer.encode(word.decode(), add_special_tokens=False).ids)

    def model(self, part: bytes) -> bytes:
        # Visible ASCII characters stand for themselves.
        seen = part.decode().replace(" ", BLANK) if part.isascii() and part[-1] > 32 else part.decode("latin-1").translate(BYTE_CHARACTERS)
        return self.packed([t.id for t in self.tokenizer.model.tokenize(seen)])

    def __call__(self, word: bytes) -> bytes:
        if not self.direct or not self.SIMPLE.fullmatch(word):
            return self.whole(word)
        ids = []
        for part in self.PARTS.findall(word):
            found = self.kept.get(part)
            if found is None:
                found = self.model(part)
                if len(self.kept) < KEPT_PARTS:
                    self.kept[part] = found
            ids.append(found)
        return b"".join(ids)

    def words(self, data: bytes, edges: np.ndarray, chosen: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The ids of the ``chosen`` ones of the words between ``edges``, and where each chosen word's ids start."""
        view = pa.Array.from_buffers(pa.large_binary(), len(edges) - 1, [None, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(data)])
        # Equal words are encoded once.
        listed = view.take(pa.array(chosen)).dictionary_encode()
        ids = list(map(self, listed.dictionary.to_pylist()))
        codes = listed.indices.to_numpy()
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        return b"".join(map(ids.__getitem__, codes.tolist())), np.concatenate([[0], np.cumsum(lengths[codes])]).astype(np.int64)


def shared_chunk_filter(texts: DataFrame, size: int, bits: int) -> np.ndarray:
    """A filter of ``bits`` bits that lets through every chunk that occurs twice or more, and few others."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, _, _, starts, stops = chunks(batch["text"], size)
            keys, times = np.unique(chunk_keys(data, starts, stops), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(times)], ["chunk", "n"])

    often = texts.mapInArrow(count, "chunk long, n long").groupBy("chunk").agg(F.sum("n").alias("n")).where("n > 1")
    slot = F.pmod("chunk", F.lit(bits))
    bit = F.expr(f"shiftleft(1L, cast(pmod(chunk, {bits}) % 32 AS int))")
    found = often.groupBy(F.floor(slot / 32).alias("place")).agg(F.bit_or(bit).alias("bits")).toArrow()
    table = np.zeros(bits // 32, np.uint32)
    table[found["place"].to_numpy()] = found["bits"].to_numpy().astype(np.uint32)
    return table


def encode_texts(docs: DataFrame, tokenizer_path: str, size: int = 512, filter_bits: int = 1 << 26) -> DataFrame:
    """``doc_id, ids`` per row of ``docs`` (doc_id, text; null text: empty); ids are little-endian unsigned 32-bit numbers.

    A rolling hash cuts texts into chunks of about ``size`` bytes.  A chunk that occurs
    more than once, in one document or many, is encoded once, and its ids are joined
    back.  Its two ends are left out, since its neighbours may change them: the text
    around each join, up to the nearest places where a token starts in any context,
    is encoded with the document, as are chunks that occur once.  The result
    equals encoding every text as a whole.

    Which chunks occur twice is told by a filter of ``filter_bits`` bits (a power of two)
    that all tasks hold.  A crowded filter takes more chunks for shared than are; the ids stay right.

    ``tokenizer_path`` is a byte-level BPE file of the ``tokenizers`` library, readable on
    every executor.  Special tokens are not added, but their strings in a text count
    as the library's default has it.  Repeated rows stay separate, null ids too; other columns are ignored.
    """
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(shared_chunk_filter(texts.select("text"), size, filter_bits))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh3_128_digest

        encoder, told, table = ByteEncoder(tokenizer_path), set(), shared.value
        for batch in slices(batches):
            data, edges, words, starts, stops = chunks(batch["text"], size)
            slots = chunk_keys(data, starts, stops) % np.uint64(filter_bits)
            common = (table[slots // np.uint64(32)] >> (slots % np.uint64(32)).astype(np.uint32) & np.uint32(1)).astype(bool)
            starts, stops = starts[common], stops[common]
            # Words outside of shared chunks are encoded here.
            own = np.flatnonzero(np.searchsorted(starts, words[:-1], "right") == np.searchsorted(stops, words[:-1], "right"))
            ids, id_starts = encoder.words(data, words, own)
            at = lambda places: id_starts[np.searchsorted(words[own], places)].tolist()
            id_edges, until, behind = at(edges), at(starts), at(stops)
            first = np.searchsorted(starts, edges).tolist()
            bounds = list(zip(starts.tolist(), stops.tolist()))
            out = []
            for i, (row, doc_id) in enumerate(zip(batch["row"].to_pylist(), batch["doc_id"].to_pylist())):
                done = id_edges[i]
                for part, c in enumerate(range(first[i], first[i + 1])):
                    chunk = data[bounds[c][0] : bounds[c][1]]
                    key = xxh3_128_digest(chunk)
                    out.append((row, doc_id, part, ids[done : until[c]], key, None if key in told else chunk))
                    told.add(key)
                    done = behind[c]
                out.append((row, doc_id, first[i + 1] - first[i], ids[done : id_edges[i + 1]], None, None))
            yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*out), schema)], schema=schema)

    def encode_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ByteEncoder(tokenizer_path)
        for batch in slices(batches, limit=4 << 20):
            data, edges, words, _, _ = chunks(batch["text"].cast(pa.string()), size)
            ids, id_starts = encoder.words(data, words, np.arange(len(words) - 1))
            ends = id_starts[np.searchsorted(words, edges)].tolist()
            yield pa.RecordBatch.from_arrays([batch["chunk"], pa.array([ids[a:b] for a, b in zip(ends, ends[1:])], pa.binary())], ["chunk", "chunk_ids"])

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = ByteEncoder(tokenizer_path).kind
        parts = (r for b in batches for r in zip(*(b[c].to_pylist() for c in ("row", "doc_id", "ids", "chunk_ids"))))
        done, held = [], 0
        for (_, doc_id), group in groupby(parts, lambda r: r[:2]):
            ids = b"".join(x for r in group for x in r[2:] if x)
            done.append((doc_id, np.frombuffer(ids, kind).astype("<u4").tobytes()))
            held += len(ids)
            if held > 4 << 20:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*done), (pa.int64(), pa.binary()))], ["doc_id", "ids"])
                done, held = [], 0
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*done), (pa.int64(), pa.binary()))], ["doc_id", "ids"])

    schema = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), ("part", pa.int64()), ("ids", pa.binary()), ("chunk", pa.binary()), ("text", pa.binary())])
    parts = materialize(texts.mapInArrow(encode, "row long, doc_id long, part long, ids binary, chunk binary, text binary"), "encoded_parts", compression="zstd")
    listed = parts.where("text IS NOT NULL").groupBy("chunk").agg(F.first("text").alias("text"))
    encoded = materialize(listed.mapInArrow(encode_chunks, "chunk binary, chunk_ids binary"), "encoded_chunks")

    columns = ["row", "doc_id", "part", "ids", "chunk_ids"]
    ends = parts.where("chunk IS NULL").withColumn("chunk_ids", F.lit(None).cast("binary")).select(columns)
    cut = parts.where("chunk IS NOT NULL").join(encoded, "chunk").select(columns).unionByName(ends.where("part > 0"))
    whole = ends.where("part = 0").unionByName(cut.repartition("row").sortWithinPartitions("row", "part"))
    return whole.mapInArrow(assemble, "doc_id long, ids binary")


def decode_ids(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``text`` to ``encoded`` (doc_id, ids as ``encode_texts`` gives them), special tokens included.

    Each id stands for some bytes; those that don't form UTF-8 together become U+FFFD.  Ids outside of
    the vocabulary stand for nothing.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import Tokenizer

        vocabulary = Tokenizer.from_file(tokenizer_path).get_vocab(with_added_tokens=True)
        byte_of = {chr(BYTE_CHARACTERS.get(b, b)): b for b in range(256)}
        pieces = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            pieces[i] = bytes(map(byte_of.__getitem__, token)) if byte_of.keys() >= set(token) else token.encode()
        for batch in slices(batches, "ids"):
            texts = []
            for ids in batch["ids"]:
                numbers = np.frombuffer(ids.as_buffer(), "<u4")
                known = numbers if not len(numbers) or numbers.max() < len(pieces) else numbers[numbers < len(pieces)]
                texts.append(b"".join(map(pieces.__getitem__, known.tolist())).decode("utf-8", "replace"))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["ids"], pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids binary, text string")
