"""Token id files: documents in id order, compressed by a grammar of repeated id pairs."""

from __future__ import annotations

from collections.abc import Collection, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinerank.llm.text import slices, split_words, take_runs
from cinerank.llm.token_counts import WordEncoder

#: Words, without case and punctuation, whose ids a worker keeps in memory: the last ones used.
KEPT_STEMS = 300_000


@lru_cache(1)
def _word_encoder(tokenizer_path: str) -> WordEncoder:
    """One encoder for all tasks of a worker, so that words met in one needn't be encoded again in the next."""
    return WordEncoder(tokenizer_path, KEPT_STEMS)


FILE_COLUMNS = (
    "first_doc long, n_tokens long, docs binary, doc_tokens binary, doc_symbols binary, first_rule long, rules binary, rule_lengths binary, symbols binary"
)

READ_COLUMNS = "doc_id long, start long, n_tokens long, ids binary"


def encode_texts(texts: pa.Array, encode: WordEncoder, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts in one array, each text followed by ``end_id``, and the length of each."""
    rows, words = split_words(texts)
    coded = words.dictionary_encode()
    ids, lengths = encode.encode_all(coded.dictionary)
    # The end of each text is one more word.
    end = len(lengths)
    codes = np.insert(coded.indices.to_numpy(), np.searchsorted(rows, np.arange(len(texts)), "right"), end)
    flat, each = take_runs(np.append(ids, np.uint32(end_id)), np.append(lengths, 1), codes)
    return flat, np.diff(np.cumsum(each)[codes == end], prepend=0)


def _short_hash(pairs: np.ndarray) -> np.ndarray:
    """18 bits of each pair's hash."""
    return pairs * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(46)


def repair(symbols: np.ndarray, breaks: np.ndarray, first_rule: int, rounds: int = 8, per_round: int = 4096, least: int = 16) -> tuple[np.ndarray, np.ndarray]:
    """Re-Pair: replace frequent pairs of neighbours by new symbols, again and again.

    Each round counts all pairs, gives the up to ``per_round`` most frequent ones that
    occur ``least`` times or more a symbol each, and replaces them from left to
    right.  Pairs don't cross ``breaks`` (true where a document starts).  Returns
    the rules, in which row i is the pair behind symbol ``first_rule + i``, and the
    remaining symbols; ``breaks`` of those is where ``breaks`` was true.
    """
    rules: list[np.ndarray] = []
    newest, next_symbol = 0, first_rule
    left_over = None
    for _ in range(rounds):
        if len(symbols) < 2:
            break
        pairs = symbols[:-1].astype(np.uint64) << np.uint64(32) | symbols[1:]
        # No pair gets more frequent, so only new ones and those left over can be frequent now.
        new = symbols >= newest
        able = new[:-1] | new[1:]
        if left_over is not None:
            able |= left_over[_short_hash(pairs)]
        spots = np.flatnonzero(able & ~breaks[1:])
        pairs = pairs[spots]
        ordered = np.sort(pairs)
        at = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(ordered) else np.array([], int)
        times = np.diff(at, append=len(ordered))
        often = np.flatnonzero(times >= least)
        left_over = None
        if len(often) > per_round:
            by_times = np.argsort(-times[often], kind="stable")
            left_over = np.zeros(1 << 18, bool)
            left_over[_short_hash(ordered[at[often[by_times[per_round:]]]])] = True
            often = often[by_times[:per_round]]
        if not len(often):
            break
        chosen = np.sort(ordered[at[often]])
        del ordered
        # A small table of hashes rules out most other pairs, and tells the place of nearly all chosen ones.
        listed = np.full(1 << 18, -1, np.int32)
        listed[_short_hash(chosen)] = np.arange(len(chosen))
        place = listed[_short_hash(pairs)]
        known = np.flatnonzero(place >= 0)
        spots, place, found = spots[known], place[known], pairs[known]
        other = np.flatnonzero(chosen[place] != found)
        place[other] = np.minimum(np.searchsorted(chosen, found[other]), len(chosen) - 1)
        hit = chosen[place] == found
        spots, place = spots[hit], place[hit]
        # In a run of hits that overlap, every other one is replaced.
        first = np.flatnonzero(np.diff(spots, prepend=-2) > 1)
        even = (np.arange(len(spots)) - np.repeat(first, np.diff(first, append=len(spots)))) & 1 == 0
        spots, place = spots[even], place[even]
        symbols = symbols.copy()
        symbols[spots] = (next_symbol + place).astype(np.uint32)
        keep = np.ones(len(symbols), bool)
        keep[spots + 1] = False
        symbols, breaks = symbols[keep], breaks[keep]
        rules.append(np.stack([chosen >> np.uint64(32), chosen & np.uint64(0xFFFFFFFF)], axis=1).astype(np.uint32))
        newest, next_symbol = next_symbol, next_symbol + len(chosen)
    return np.concatenate(rules) if rules else np.empty((0, 2), np.uint32), symbols


def rule_lengths(rules: np.ndarray, first_rule: int) -> np.ndarray:
    """How many ids each rule stands for; a rule uses only ids and earlier rules."""
    lengths = np.ones(first_rule + len(rules), np.uint32)
    done = 0
    while done < len(rules):
        # All rules up to the first one that uses a rule of this stretch.
        late = np.flatnonzero(rules[done:].max(axis=1) >= first_rule + done)
        stop = done + int(late[0]) if len(late) else len(rules)
        lengths[first_rule + done : first_rule + stop] = lengths[rules[done:stop]].sum(axis=1)
        done = stop
    return lengths[first_rule:]


def expand(symbols: np.ndarray, rules: np.ndarray, first_rule: int) -> np.ndarray:
    """The ids behind ``symbols``, which may be any stretch of a shard."""
    while len(symbols) and (coded := symbols >= first_rule).any():
        size = coded.astype(np.int64) + 1
        at = np.cumsum(size) - size
        out = np.empty(int(size.sum()), np.uint32)
        out[at[~coded]] = symbols[~coded]
        pair = rules[symbols[coded] - first_rule]
        out[at[coded]], out[at[coded] + 1] = pair[:, 0], pair[:, 1]
        symbols = out
    return symbols


def rule_runs(rules: np.ndarray, lengths: np.ndarray, first_rule: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids behind every symbol of a shard, one symbol after the other, and how many each has."""
    own = np.arange(first_rule, dtype=np.uint32)
    ids = expand(np.arange(first_rule, first_rule + len(rules), dtype=np.uint32), rules, first_rule)
    return np.concatenate([own, ids]), np.concatenate([np.ones(first_rule, np.int64), lengths])


def expand_stretch(symbols: np.ndarray, rules: np.ndarray, lengths: np.ndarray, first_rule: int, first: int, count: int) -> np.ndarray:
    """The ids from place ``first`` on, up to ``count``, behind ``symbols``; only the symbols that cover them are expanded."""
    covers = np.ones(len(symbols), np.int64)
    coded = symbols >= first_rule
    covers[coded] = lengths[symbols[coded] - first_rule]
    ends = np.cumsum(covers)
    stop = min(first + count, int(ends[-1]) if len(ends) else 0)
    if first >= stop:
        return np.empty(0, np.uint32)
    lo, hi = np.searchsorted(ends, first, "right"), np.searchsorted(ends, stop, "left") + 1
    skip = first - int(ends[lo] - covers[lo])
    return expand(symbols[lo:hi], rules, first_rule)[skip : skip + stop - first]


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int, shard_bytes: int = 8 << 20) -> None:
    """Encode every text of ``docs`` (doc_id, text; null text: empty) and write the ids below ``path``.

    Documents are dealt out by ranges of ``doc_id`` and sorted, so shards follow each
    other in ascending order (null first).  A shard holds about ``shard_bytes`` of text and is
    one row of a Parquet file: the documents' ids and lengths, the shard's grammar
    (rules and the number of ids that each stands for) and the symbols that remain.
    ``read_documents`` uses these lengths to expand only what is asked for.

    ``end_id`` follows every document.  ``tokenizer_path`` is a file of the
    ``tokenizers`` library, readable on every executor, whose pre-tokenizer never
    joins text across white space; no other special tokens are added.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _word_encoder(tokenizer_path)
        first_rule = max(encode.tokenizer.get_vocab_size(), end_id + 1)
        for batch in slices(batches, limit=shard_bytes):
            ids, lengths = encode_texts(batch["text"], encode, end_id)
            starts = np.zeros(len(ids), bool)
            starts[np.cumsum(lengths) - lengths] = True
            rules, symbols = repair(ids, starts, first_rule)
            each = rule_lengths(rules, first_rule)
            covers = np.where(symbols >= first_rule, each[np.maximum(symbols.astype(np.int64) - first_rule, 0)] if len(each) else 1, 1)
            ends = np.searchsorted(np.cumsum(covers), np.cumsum(lengths)) + 1
            blob = lambda x, kind: np.ascontiguousarray(x, kind).tobytes()
            numbers = pc.fill_null(batch["doc_id"], np.iinfo(np.int64).min).to_numpy()
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "first_doc": int(numbers[0]), "n_tokens": len(ids), "docs": blob(numbers, "<i8"), "doc_tokens": blob(lengths, "<i8"),
                        "doc_symbols": blob(np.diff(ends, prepend=0), "<i8"), "first_rule": first_rule, "rules": blob(rules, "<u4"),
                        "rule_lengths": blob(each, "<u4"), "symbols": blob(symbols, "<u4"),
                    }
                ],
                schema=schema,
            )

    schema = pa.schema([(c.split()[0], {"long": pa.int64(), "binary": pa.binary()}[c.split()[1]]) for c in FILE_COLUMNS.split(", ")])
    ordered = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(pack, FILE_COLUMNS).write.option("compression", "zstd").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of every document in token files.

    ``start`` counts the ids of all documents before it; ``ids`` holds unsigned
    32-bit little-endian numbers.
    """

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                read = lambda name, kind: np.frombuffer(row[name], kind)
                numbers, lengths, ends = read("docs", "<i8"), read("doc_tokens", "<i8"), np.cumsum(read("doc_symbols", "<i8"))
                symbols = read("symbols", "<u4")
                # Each rule is expanded once, not wherever its symbol stands.
                runs = rule_runs(read("rules", "<u4").reshape(-1, 2), read("rule_lengths", "<u4"), row["first_rule"])
                starts = row["start"] + np.cumsum(lengths) - lengths
                # About a million symbols at a time, whole documents each.
                at = 0
                while at < len(numbers):
                    before = ends[at - 1] if at else 0
                    stop = max(at + 1, int(np.searchsorted(ends, before + (1 << 20), "right")))
                    ids = take_runs(*runs, symbols[before : ends[stop - 1]])[0].astype("<u4")
                    offsets = np.concatenate([[0], np.cumsum(lengths[at:stop])]) * 4
                    texts = pa.Array.from_buffers(pa.large_binary(), stop - at, [None, pa.py_buffer(offsets), pa.py_buffer(ids)]).cast(pa.binary())
                    none = numbers[at:stop] == np.iinfo(np.int64).min
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(numbers[at:stop], mask=none), pa.array(starts[at:stop]), pa.array(lengths[at:stop]), texts], ["doc_id", "start", "n_tokens", "ids"]
                    )
                    at = stop

    shards = _shards(spark, path)
    # The shards themselves stay where they are read.
    starts = F.broadcast(_shard_starts(shards).select("file", "at", "start"))
    return shards.join(starts, ["file", "at"]).mapInArrow(unpack, READ_COLUMNS)


def _shards(spark: SparkSession, path: str) -> DataFrame:
    """The rows of token files, each with its file and its place there."""
    return spark.read.schema(FILE_COLUMNS).parquet(path).withColumn("file", F.col("_metadata.file_name")).withColumn("at", F.col("_metadata.row_index"))


def _shard_starts(shards: DataFrame) -> DataFrame:
    """One small row per shard: the ids before it, and the first document of the shard that follows."""
    order = Window.orderBy("first_doc", "file", "at")
    before = F.sum("n_tokens").over(order.rowsBetween(Window.unboundedPreceding, -1))
    return shards.select("first_doc", "file", "at", "n_tokens").select(
        "file", "at", "first_doc", F.coalesce(before, F.lit(0)).alias("start"), F.lead("first_doc").over(order).alias("next_doc")
    )


def read_documents(spark: SparkSession, path: str, doc_ids: Collection[int], first: int = 0, count: int | None = None) -> DataFrame:
    """The token ids of a few documents, or a stretch of each: columns as in ``read_token_files``.

    ``first`` and ``count`` choose ids within each document; ``start`` and ``n_tokens``
    then tell of that stretch.  Only files that hold a requested document are
    read, and only the symbols behind the stretch are expanded.  Ids that no document
    has are left out; documents with the same id all come back, even with an empty stretch.
    """
    wanted = np.array(sorted(set(doc_ids)), np.int64)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                read = lambda name, kind: np.frombuffer(row[name], kind)
                numbers, lengths, ends = read("docs", "<i8"), read("doc_tokens", "<i8"), np.cumsum(read("doc_symbols", "<i8"))
                rules, each, symbols = read("rules", "<u4").reshape(-1, 2), read("rule_lengths", "<u4"), read("symbols", "<u4")
                starts = row["start"] + np.cumsum(lengths) - lengths
                for i in np.flatnonzero(np.isin(numbers, wanted)).tolist():
                    own = symbols[ends[i - 1] if i else 0 : ends[i]]
                    ids = expand_stretch(own, rules, each, row["first_rule"], first, int(lengths[i]) if count is None else count)
                    columns = [numbers[i : i + 1], starts[i : i + 1] + min(first, int(lengths[i])), [len(ids)], [ids.astype("<u4").tobytes()]]
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (*[pa.int64()] * 3, pa.binary()))], ["doc_id", "start", "n_tokens", "ids"])

    shards = _shards(spark, path)
    # A document's shard begins no later than the document, and the next one no earlier.
    holds = F.exists(F.lit(wanted.tolist()) if len(wanted) else F.array().cast("array<long>"), lambda i: (i >= F.col("first_doc")) & F.coalesce(i <= F.col("next_doc"), F.lit(True)))
    found = _shard_starts(shards).where(holds).select("file", "at", "start").collect()
    places = spark.createDataFrame(found, "file string, at long, start long")
    few = shards.where(F.col("file").isin(sorted({r.file for r in found})))
    return few.join(F.broadcast(places), ["file", "at"]).mapInArrow(unpack, READ_COLUMNS)


def token_digests(files: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of what ``read_token_files`` returns."""
    return files.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
