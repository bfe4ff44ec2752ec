"""Top-N recommendation from factor tables.

Users and items are cut into hash blocks; each (user block, item block) pair is
scored by a task of its own, so that all tasks are equally long, and each user's ``n`` best per item
block are merged by a ranking window.  User blocks are large, so that the item
table is copied few times; neither table passes through the driver.

Within a pair of blocks, items with similar factors are grouped.  The range of a
group's factors limits the scores that a user can give its items, so a user skips
every group that can't reach the ``n``-th best score found; the more items there
are, the larger the part skipped.  The pairs left are screened in single precision,
and only those that may enter a list get their exact score.

No user-item pair becomes a row.  Ties are broken by the lower item id on the
score rounded to FLOAT, so the published ranking agrees with the published
scores.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The scoring functions below run in Python workers; shipping them by value means
# the workers need NumPy and Arrow but not this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

USER_BLOCK = 131_072
ITEM_NUMBERS = 25_000_000  # factors times rank in a block of items (100 MB); users skip more of a large block
_CHUNK_CELLS = 16_000_000  # scores or limits held at once per task (64 MB in single precision)
_GROUP_ITEMS = 512  # items with similar factors that are taken or skipped together
_FIRST_GROUPS = 3  # most promising groups that a user is scored against before others are skipped
_MERGE_PAIRS = 2_000_000  # pairs that may enter lists, held until they are merged
_TASK_CELLS = 100_000_000  # pairs that are worth a task of their own

RECOMMENDATION_SCHEMA = "user_id int, rank int, item_id int, score float"


def top_n_rows(scores: np.ndarray, n: int):
    """Best ``n`` columns per row of a FLOAT score matrix whose columns are in ascending item id.

    Returns ``(row, column, score, rank)`` arrays.  ``argpartition`` finds each
    row's n-th best score in linear time; every column at or above it is a
    candidate, and candidates are ordered by score, then column (lower id first).
    """
    rows, cols = scores.shape
    k = min(n, cols)
    if rows == 0 or k == 0:
        empty = np.array([], dtype=np.int64)
        return empty, empty, np.array([], dtype=np.float32), empty
    if k < cols:
        kth = -np.partition(-scores, k - 1, axis=1)[:, k - 1]
        r, c = np.nonzero(scores >= kth[:, None])
    else:
        r, c = np.nonzero(np.ones_like(scores, dtype=bool))
    s = scores[r, c]
    order = np.lexsort((c, -s, r))
    r, c, s = r[order], c[order], s[order]
    first = np.searchsorted(r, np.arange(rows))
    rank = np.arange(len(r)) - first[r] + 1
    keep = rank <= k
    return r[keep], c[keep], s[keep], rank[keep]


def dot_scores(user_ids: np.ndarray, U: np.ndarray, item_ids: np.ndarray, V: np.ndarray) -> np.ndarray:
    """Dot products, rounded to FLOAT as they are published."""
    return (U @ V.T).astype(np.float32)


def exact_dot_scores(user_ids: np.ndarray, U: np.ndarray, item_ids: np.ndarray, V: np.ndarray) -> np.ndarray:
    """Dot products in double precision."""
    return U @ V.T


def cosine_scores(ids: np.ndarray, U: np.ndarray, item_ids: np.ndarray, V: np.ndarray) -> np.ndarray:
    """Cosines of all pairs of different items, to nine decimals."""
    scores = np.round(U @ V.T / np.sqrt(np.outer((U * U).sum(axis=1), (V * V).sum(axis=1))), 9)
    scores[ids[:, None] == item_ids] = -np.inf
    return scores


def directions(M: np.ndarray) -> np.ndarray:
    """The rows of a matrix scaled to length 1."""
    return M / np.sqrt((M * M).sum(axis=1))[:, None]


def _similar_groups(V: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """An order of the rows in which similar ones stand together, and where each group of up to ``size`` starts."""
    order, starts, todo = np.arange(len(V)), [], [(0, len(V))]
    while todo:
        lo, hi = todo.pop()
        if hi - lo <= size:
            order[lo:hi].sort()
            starts.append(lo)
            continue
        part, half = V[order[lo:hi]], (hi - lo) // 2
        order[lo:hi] = order[lo:hi][np.argpartition(part[:, part.var(axis=0).argmax()], half)]
        todo += [(lo + half, hi), (lo, lo + half)]
    return order, np.array(starts)


def _merge_lists(best: np.ndarray, best_ids: np.ndarray, found: list) -> None:
    """Put ``(row, item id, score)`` arrays into the rows' lists, best scores first, ties by lower item id."""
    r, ids, s = (np.concatenate(x) for x in zip(*found))
    rows, r = np.unique(r, return_inverse=True)
    k = best.shape[1]
    r = np.concatenate([np.repeat(np.arange(len(rows)), k), r])
    ids = np.concatenate([best_ids[rows].ravel(), ids])
    s = np.concatenate([best[rows].ravel(), s])
    by = np.lexsort((ids, -s, r))
    by = by[np.arange(len(by)) - np.searchsorted(r[by], r[by]) < k]
    best[rows], best_ids[rows] = s[by].reshape(-1, k), ids[by].reshape(-1, k)
    found.clear()


def longest_first(user_ids: np.ndarray, U: np.ndarray, item_ids: np.ndarray, V: np.ndarray, n: int, scores=dot_scores,
                  first: int = _GROUP_ITEMS):
    """Top ``n`` rows of ``V`` for each row of ``U``, leaving out groups of items that can't enter a list.

    Returns ``(row, item id, score, rank)`` arrays, ties by lower item id.  ``scores``
    must give dot products or ``cosine_scores``.  Groups hold up to ``first`` similar items, or ``n`` if that is
    more.  After its most promising groups, a user takes those that may still change its list, the longest factors
    first.  Pairs that may enter a list are found by dot products in single precision, with a margin for their rounding.
    """
    k = min(n, len(V))
    # Cosines are the dot products of directions.
    near_U, near_V = (directions(U), directions(V)) if scores is cosine_scores else (U, V)
    near_U, near_V = near_U.astype(np.float32), near_V.astype(np.float32)
    # Within a group, rows stand in ascending id.
    by_id = np.argsort(item_ids, kind="stable")
    order, starts = _similar_groups(near_V[by_id], max(first, k))
    order = by_id[order]
    item_ids, V, near_V = item_ids[order], V[order], near_V[order]
    groups = [slice(lo, hi) for lo, hi in zip(starts, [*starts[1:], len(V)])]

    # No item of a group lies outside its box of lowest and highest factors, or farther from the middle than its radius.
    low, high = np.minimum.reduceat(near_V, starts), np.maximum.reduceat(near_V, starts)
    middle = (low + high) / 2
    radius = np.array([np.sqrt(((near_V[g] - m) ** 2).sum(axis=1).max()) for g, m in zip(groups, middle)])
    corner = np.sqrt((np.maximum(-low, high) ** 2).sum(axis=1))
    reach = np.sqrt((near_U * near_U).sum(axis=1))
    # The margin covers rounding in the limits and in the dot products.
    margin = reach * corner.max() * (U.shape[1] + 4) * 2.0**-21

    kind = scores(user_ids[:1], U[:1], item_ids[:1], V[:1]).dtype
    best, best_ids = np.full((len(U), k), -np.inf, kind), np.zeros((len(U), k), item_ids.dtype)
    step = max(1, _CHUNK_CELLS // max(len(groups), first, k))
    for lo in range(0, len(U), step):
        users = np.arange(lo, min(lo + step, len(U)))
        own, found = near_U[users], []
        limit = np.maximum(own, 0) @ high.T + np.minimum(own, 0) @ low.T
        np.minimum(limit, own @ middle.T + reach[users, None] * radius, out=limit)
        taken = np.zeros(limit.shape, bool)
        for _ in range(min(_FIRST_GROUPS, len(groups))):
            group = limit.argmax(axis=1)
            limit[users - lo, group], taken[users - lo, group] = -np.inf, True
            by = np.argsort(group, kind="stable")
            for rows in np.split(by, np.flatnonzero(np.diff(group[by])) + 1):
                g, rows = groups[group[rows[0]]], users[rows]
                s = scores(user_ids[rows], U[rows], item_ids[g], V[g])
                s[np.isnan(s)] = -np.inf
                r, c, s, _ = top_n_rows(s, n)
                found.append((rows[r], item_ids[g][c], s))
        _merge_lists(best, best_ids, found)

        enough = (best[users, -1] - margin[users]).astype(np.float32)
        # An equal score may still win by its lower id.
        able = np.ascontiguousarray((~(limit < enough[:, None]) & ~taken).T)
        held = 0
        for i in np.argsort(-corner, kind="stable"):
            rows, g = np.flatnonzero(able[i]), groups[i]
            r, c = np.divmod(np.flatnonzero(~(own[rows] @ near_V[g].T < enough[rows, None])), g.stop - g.start)
            if not len(r):
                continue
            some, r = np.unique(r, return_inverse=True)
            items, c = np.unique(c, return_inverse=True)
            rows, items = users[rows[some]], items + g.start
            s = scores(user_ids[rows], U[rows], item_ids[items], V[items])[r, c]
            good = s >= best[rows[r], -1]
            found.append((rows[r[good]], item_ids[items[c[good]]], s[good]))
            held += len(found[-1][0])
            if held > _MERGE_PAIRS:
                _merge_lists(best, best_ids, found)
                enough, held = (best[users, -1] - margin[users]).astype(np.float32), 0
        if found:
            _merge_lists(best, best_ids, found)
    r, c = np.nonzero(best > -np.inf)
    return r, best_ids[r, c], best[r, c], c + 1


def _all_pairs(user_ids: np.ndarray, U: np.ndarray, item_ids: np.ndarray, V: np.ndarray, n: int, scores):
    """What ``longest_first`` returns, for scores of any kind: every pair is scored, some users at a time."""
    by_id = np.argsort(item_ids, kind="stable")
    item_ids, V, out = item_ids[by_id], V[by_id], []
    step = max(1, _CHUNK_CELLS // len(V))
    for lo in range(0, len(U), step):
        r, c, s, rank = top_n_rows(scores(user_ids[lo:lo + step], U[lo:lo + step], item_ids, V), n)
        out.append([x[s > -np.inf] for x in (r + lo, item_ids[c], s, rank)])
    return [np.concatenate(x) for x in zip(*out)]


def _factors(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Ids and factors, one row each."""
    features = rows["features"].flatten().to_numpy(zero_copy_only=False)
    return rows["id"].to_numpy().astype(np.int64), features.reshape(len(rows), -1)


def _block_top_n(n: int, scores=dot_scores, bounded: bool = True):
    kind = pa.float32() if scores is dot_scores else pa.float64()
    schema = pa.schema([("user_id", pa.int32()), ("rank", pa.int32()), ("item_id", pa.int32()), ("score", kind)])

    def score(batches):
        sides = {True: [], False: []}
        for rows in batches:
            for is_user, side in sides.items():
                own = rows.filter(pc.equal(rows["is_user"], is_user))
                if len(own):
                    side.append(_factors(own))
        if not all(sides.values()):
            return
        (user_ids, U), (item_ids, V) = ([np.concatenate(x) for x in zip(*side)] for side in sides.values())
        sides.clear()
        r, ids, s, rank = (longest_first if bounded else _all_pairs)(
            user_ids, U.astype(np.float64), item_ids, V.astype(np.float64), n, scores)
        columns = [pa.array(x).cast(t) for x, t in zip((user_ids[r], rank, ids, s), schema.types)]
        yield pa.RecordBatch.from_arrays(columns, schema=schema)

    return score


def _schema(scores) -> str:
    return RECOMMENDATION_SCHEMA if scores is dot_scores else RECOMMENDATION_SCHEMA.replace("float", "double")


def _blocked_top_n(users: DataFrame, items: DataFrame, n: int, n_users: int, n_items: int,
                   user_block: int, item_block: int, scores, bounded: bool) -> DataFrame:
    n_ib = max(1, math.ceil(n_items / item_block))
    # Enough blocks for all cores, as far as each has work for a while.
    spread = min(2 * users.sparkSession.sparkContext.defaultParallelism, n_users * n_items // _TASK_CELLS)
    n_ub = max(1, math.ceil(n_users / user_block), math.ceil(spread / n_ib))
    ub = F.pmod(F.xxhash64("id"), F.lit(n_ub)).cast("int")
    ib = F.pmod(F.xxhash64("id"), F.lit(n_ib)).cast("int")
    # Each user row goes to every item block of its user block, and each item row
    # to every user block: n_users * n_ib + n_items * n_ub rows in total.
    user_rows = users.select(F.explode(F.sequence(ub * n_ib, ub * n_ib + (n_ib - 1))).alias("block"),
                             F.lit(True).alias("is_user"), "id", "features")
    item_rows = items.select(F.explode(F.sequence(ib, ib + (n_ub - 1) * n_ib, F.lit(n_ib))).alias("block"),
                             F.lit(False).alias("is_user"), "id", "features")
    # Hashed block numbers would put several blocks into some tasks and none into others.
    blocks = user_rows.unionByName(item_rows).repartitionById(n_ub * n_ib, F.col("block"))
    candidates = blocks.select("is_user", "id", "features").mapInArrow(_block_top_n(n, scores, bounded), _schema(scores))
    if n_ib == 1:
        return candidates
    ranking = Window.partitionBy("user_id").orderBy(F.desc("score"), F.asc("item_id"))
    return (
        candidates.withColumn("rank", F.row_number().over(ranking).cast("int"))
        .where(F.col("rank") <= n)
        .select("user_id", "rank", "item_id", "score")
    )


def recommend_top_n(users: DataFrame, items: DataFrame, n: int = 10, user_block: int = USER_BLOCK,
                    item_block: int | None = None, scores=dot_scores, bounded: bool = True) -> DataFrame:
    """Top ``n`` items per user by dot product: ``user_id, rank, item_id, score``.

    ``scores`` names another function of two blocks; all but the default give doubles.
    Set ``bounded`` to false if it gives anything but dot products or cosines: all pairs are then scored.

    ``users`` and ``items`` are factor tables (``id INT, features ARRAY<FLOAT>``).
    Items the user has rated are not excluded.  Fewer than ``n`` rows come back
    for a user only when there are fewer than ``n`` items.  Blocks of items hold
    ``ITEM_NUMBERS`` factors unless ``item_block`` gives their number of items.
    """
    n_items, rank = items.agg(F.count(F.lit(1)), F.max(F.size("features"))).first()
    item_block = item_block or max(1, ITEM_NUMBERS // max(1, rank or 1))
    if n_items == 0 or n <= 0:
        return users.sparkSession.createDataFrame([], _schema(scores))
    return _blocked_top_n(users, items, n, users.count(), n_items, user_block, item_block, scores, bounded)


def similar_items(items: DataFrame, n: int = 10, user_block: int = USER_BLOCK,
                  item_block: int | None = None) -> DataFrame:
    """Per item, the ``n`` others whose factors have the highest cosine: ``item_id, rank, similar_id, similarity``.

    Ties go to the lower id.  Items whose factors are all zero have no direction and take no part.
    """
    directed = items.where(F.exists("features", lambda x: x != 0))
    # Both sides of the scoring need columns of their own.
    others = directed.select(F.col("id").alias("id"), F.col("features").alias("features"))
    found = recommend_top_n(directed, others, n, user_block, item_block, cosine_scores)
    return found.select(F.col("user_id").alias("item_id"), "rank", F.col("item_id").cast("long").alias("similar_id"), F.col("score").alias("similarity"))


def ranked_item_ids(recommendations: DataFrame) -> DataFrame:
    """Per user, the recommended item ids in rank order (``user_id, item_ids``)."""
    ordered = F.array_sort(F.collect_list(F.struct("rank", "item_id")))
    return recommendations.groupBy("user_id").agg(F.transform(ordered, lambda x: x["item_id"]).alias("item_ids"))


def recommended_titles(recommendations: DataFrame, movies: DataFrame) -> DataFrame:
    """Recommendations joined to the catalog; missing ids vanish, ranks keep their gaps."""
    titles = movies.select(F.col("m_id"), "m_title")
    joined = recommendations.join(titles, recommendations["item_id"] == titles["m_id"])
    return joined.select("user_id", "rank", "m_id", "m_title")


def title_payloads(users: DataFrame, titled: DataFrame) -> DataFrame:
    """Per user, the JSON array of ``{"m_id":..,"m_title":..}`` in rank order ('[]' when none)."""
    ordered = F.array_sort(F.collect_list(F.struct("rank", "m_id", "m_title")))
    objects = F.transform(ordered, lambda x: F.struct(x["m_id"].alias("m_id"), x["m_title"].alias("m_title")))
    payloads = titled.groupBy("user_id").agg(F.to_json(objects, {"ignoreNullFields": "false"}).alias("payload"))
    return users.select(F.col("id").alias("user_id")).distinct().join(payloads, "user_id", "left").select(
        "user_id", F.coalesce(F.col("payload"), F.lit("[]")).alias("payload")
    )
