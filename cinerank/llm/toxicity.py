"""Find toxic passages by their token log-odds, and score documents by them."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import erfc, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cinerank.llm.text import slices, split_words
from cinerank.storage import materialize

#: Marks that a word may carry at either end.
MARKS = ".,;:!?\"'()[]{}<>*_-|"


@dataclass
class ToxicityModel:
    """What ``fit_toxicity`` learned; its size is bounded by the sample that it saw."""

    tokens: dict[int, dict[str, float]]  #: by length, the beginnings of words that mark toxic texts, and their log-odds
    neutral: float  #: the score of any other word, below zero
    scale: float  #: K of the extreme-value law: segments per word that chance brings
    slope: float  #: from excess to log odds that the text is toxic
    offset: float


def best_segments(places: list[int], scores: list[float], neutral: float) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (first word, last word, score) of a text.

    ``places`` are the words with a positive score; every other word scores
    ``neutral``, below zero, so segments start and end at listed words.  One scan,
    linear in the number of listed words: each stands on a stack with the running
    sums at its start and end and a link to the nearest segment below that starts
    lower, and joins the segments that it improves.
    """
    total, last = 0.0, -1
    stack: list[tuple[int, int, float, float, int]] = []
    for place, score in zip(places, scores):
        left = total + neutral * (place - last - 1)
        total, last = left + score, place
        start, lower = place, len(stack) - 1
        # Segments that start higher can't be joined; they end up on their own.
        while lower >= 0 and stack[lower][2] >= left:
            lower = stack[lower][4]
        while lower >= 0 and stack[lower][3] < total:
            joined = lower
            start, _, left, _, lower = stack[joined]
            del stack[joined:]
        stack.append((start, place, left, total, lower))
    return [(a, b, right - left) for a, b, left, right, _ in stack]


def _log_odds(words: pa.Array, tokens: dict[int, dict[str, float]]) -> np.ndarray:
    """The highest log-odds of the listed tokens that each word begins with; 0 without any."""
    scores = np.zeros(len(words))
    for stem, listed in tokens.items():
        found = pc.fill_null(pc.index_in(pc.utf8_slice_codeunits(words, 0, stem), value_set=pa.array(list(listed), pa.string())), -1).to_numpy()
        np.maximum(scores, np.array([*listed.values(), 0.0])[found], out=scores)
    return scores


def toxic_passages(docs: DataFrame, model: ToxicityModel, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """``row, n_words, n_toxic, best, excess, passages`` for every row of ``docs``; ``row`` holds its columns ``keep``.

    ``n_toxic`` counts the words that the model lists; ``best`` is the highest segment score.

    ``passages`` are the significant segments (first word, last word, score): those
    that chance brings to a clean text of this length less than once in twenty.
    Token scores are log-likelihood ratios, so by the extreme-value law for segment
    scores a clean text of n words has ``K n exp(-s)`` segments of score s or more.
    ``excess`` adds up ``s - ln(K n)`` over the passages; without any, it is that of
    the best segment, or -1 at least.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "scanned"):
            rows, words = split_words(batch["scanned"], lower=True)
            coded = words.dictionary_encode()
            odds = _log_odds(pc.utf8_trim(coded.dictionary, MARKS), model.tokens)[coded.indices.to_numpy()]
            n = np.bincount(rows, minlength=batch.num_rows)
            first = np.cumsum(n) - n
            hits = np.flatnonzero(odds > 0)
            scores = odds[hits]
            bounds = np.searchsorted(rows[hits], np.arange(batch.num_rows + 1))
            excess, best, passages = np.full(batch.num_rows, -1.0), np.zeros(batch.num_rows), [[] for _ in range(batch.num_rows)]
            for i in np.flatnonzero(np.diff(bounds)).tolist():
                own = slice(bounds[i], bounds[i + 1])
                chance = np.log(model.scale * n[i])
                segments = best_segments((hits[own] - first[i]).tolist(), scores[own].tolist(), model.neutral)
                passages[i] = [{"first": a, "last": b, "score": s} for a, b, s in segments if s - chance > 3]
                best[i] = max(s for _, _, s in segments)
                excess[i] = sum(p["score"] - chance for p in passages[i]) or max(-1.0, best[i] - chance)
            yield pa.RecordBatch.from_arrays([batch["row"], *map(pa.array, (n, np.diff(bounds), best, excess)), pa.array(passages, kind)], names)

    names = ["row", "n_words", "n_toxic", "best", "excess", "passages"]
    kind = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64()), ("score", pa.float64())]))
    rows = docs.select(F.struct(*keep).alias("row"), F.col("text").alias("scanned"))
    found = "n_words long, n_toxic long, best double, excess double, passages array<struct<first: long, last: long, score: double>>"
    return rows.mapInArrow(scan, StructType([rows.schema["row"], *StructType.fromDDL(found)]))


def chances(toxic: np.ndarray, clean: np.ndarray, n_toxic: float, n_clean: float) -> np.ndarray:
    """How likely at least ``toxic`` of each token's texts are toxic by chance (Fisher's exact test)."""
    logs = np.concatenate([[0.0], np.cumsum(np.log(np.arange(1, n_toxic + n_clean + 1)))])
    choose = lambda n, k: logs[n] - logs[k] - logs[n - k]
    n1, n0, found = int(n_toxic), int(n_clean), []
    for y1, y0 in zip(toxic.astype(int).tolist(), clean.astype(int).tolist()):
        k = np.arange(y1, min(y1 + y0, n1) + 1)
        found.append(np.exp(choose(n1, k) + choose(n0, y1 + y0 - k) - choose(n1 + n0, y1 + y0)).sum())
    return np.array(found)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, sample: int = 20_000, stems: Sequence[int] = (4, 6, 8), prior: float = 10.0, least_z: float = 3.0, least_odds: float = 2.5
) -> ToxicityModel:
    """Learn which tokens mark toxic texts from ``labels`` (doc_id, toxic 0/1).

    At most ``sample`` labelled documents are used, chosen by a hash of their id; only
    their ids are sent to the tasks.  Tokens are the first ``stems`` letters of words, so
    inflected forms count together.  Each counts once per document, since words come
    in bursts.  Its log-odds between toxic and clean texts have a Dirichlet prior:
    ``prior`` documents in which tokens are as frequent as in all texts together.
    The model keeps tokens whose log-odds are at least ``least_odds``, if chance brings
    their counts no more often than a normal value ``least_z`` standard errors above
    its mean.  The test is exact, so tokens that no clean text holds pass it first.
    The extreme-value law and the step from a text's
    excess to a probability are then fitted on the same sample.  Without labels, or
    with one kind only, no token is toxic.
    """
    chosen = (
        labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    )
    labelled = materialize(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id"), "labelled_texts")
    n1, n0 = (float(x or 0) for x in labelled.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first())
    if not n0 or not n1:
        return ToxicityModel({}, -1.0, 1.0, 1.0, -6.0)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows, words = split_words(batch["text"], lower=True)
            toxic, words = batch["toxic"].to_numpy() == 1, pc.utf8_trim(words, MARKS)
            for stem in stems if len(words) else ():
                coded = pc.utf8_slice_codeunits(words, 0, stem).dictionary_encode()
                n = len(coded.dictionary)
                row, once = np.divmod(np.unique(rows * n + coded.indices.to_numpy()), n)
                sums = [np.bincount(once[~toxic[row]], minlength=n), np.bincount(once[toxic[row]], minlength=n)]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(n, stem)), coded.dictionary, *map(pa.array, sums)], ["stem", "token", "clean", "toxic"])

    counts = labelled.select("text", "toxic").mapInArrow(count, "stem long, token string, clean long, toxic long")
    # A token that few toxic texts hold can't be significant.
    table = counts.groupBy("stem", "token").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).where("token <> '' AND toxic > 1").toPandas()
    y0, y1 = table["clean"].to_numpy(float), table["toxic"].to_numpy(float)
    a = prior * (y0 + y1) / (n0 + n1)
    # Nothing is left of either class for a token that every text holds.
    without1, without0 = (np.maximum(n + prior - y - a, 1e-3) for n, y in ((n1, y1), (n0, y0)))
    log_odds = np.log((y1 + a) / without1) - np.log((y0 + a) / without0)
    strong = log_odds >= least_odds
    strong[strong] = chances(y1[strong], y0[strong], n1, n0) <= erfc(least_z / sqrt(2)) / 2
    tokens: dict[int, dict[str, float]] = {}
    for stem, token, odds in sorted(zip(table["stem"][strong].tolist(), table["token"][strong], log_odds[strong].tolist())):
        tokens.setdefault(stem, {})[token] = odds
    return calibrate(ToxicityModel(tokens, -1e-3, 1.0, 1.0, 0.0), labelled)


def calibrate(model: ToxicityModel, labelled: DataFrame) -> ToxicityModel:
    """Fit the neutral score, the extreme-value law and the step from excess to probability (doc_id, text, toxic)."""
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    def rated() -> DataFrame:
        return materialize(toxic_passages(labelled, model, ["toxic"]).select("row.toxic", "n_words", "n_toxic", "best", "excess"), "rated_texts")

    shares = {r.toxic: (r.hits or 0) / max(r.words or 0, 1) for r in rated().groupBy("toxic").agg(F.sum("n_toxic").alias("hits"), F.sum("n_words").alias("words")).collect()}
    model.neutral = min(-1e-3, float(np.log1p(-min(shares[1], 0.5)) - np.log1p(-min(shares[0], 0.5))))
    # A clean text of n words has a segment of score 3 or more K n exp(-3) times.
    clean = rated().where("toxic = 0").agg(F.count_if(F.col("best") >= 3).alias("found"), F.sum("n_words").alias("words")).first()
    model.scale = (clean.found + 1) * float(np.exp(3)) / max(clean.words or 0, 1)
    features = VectorAssembler(inputCols=["excess"], outputCol="features").transform(rated().select("excess", F.col("toxic").cast("double").alias("label")))
    fitted = LogisticRegression(regParam=1e-4).fit(features)
    model.slope, model.offset = max(float(fitted.coefficients[0]), 1e-3), float(fitted.intercept)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """``row, score, n_words, passages`` for every row: the probability (0 to 1) that its text is toxic.

    ``row`` is a struct of the columns ``keep``, so their names can't clash.  Texts
    without words, null ones included, get the score of a text without toxic tokens.
    """
    score = 1 / (1 + F.exp(-(F.col("excess") * model.slope + model.offset)))
    return toxic_passages(docs, model, keep).select("row", score.alias("score"), "n_words", "passages")
