"""Approximate nearest neighbours by an adaptive scan over dimensions.

Vectors of length one are turned by one random rotation, so any first dimensions of
the difference of two vectors tell its whole length with a known error. They are dealt
to lists around centres. A query visits the nearest lists and scans the vectors of each
in blocks of columns: after every block a test drops the candidates whose distance so
far says that they are not among the nearest. What is left is compared exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.session import cut_lineage

#: About so many vectors make a list, of which there are at most MAX_LISTS.
LIST_ROWS = 1024
MAX_LISTS = 4096
#: The centres, and how many lists to visit, are fitted on about so many vectors.
SAMPLE_ROWS = 65_536
SAMPLE_QUERIES = 256
#: Share of the sample's nearest neighbours that the visited lists must hold.
RECALL = 0.97
#: One task compares at most about so many vectors of a list with so many queries.
CELL_ROWS = 4096
CELL_QUERIES = 1024
COLUMN_BLOCK = 16
#: How far a distance may lie beyond its estimate before the test drops a candidate.
TEST_WIDTH = 2.1
#: Above this share of candidates left, the next block of columns is computed for all of them.
DENSE_SHARE = 0.05


def usable(vector: Column) -> Column:
    """Whether a vector has components, none of them null or non-finite, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def rotation(dims: int) -> np.ndarray:
    """A random rotation, always the same one."""
    q, r = np.linalg.qr(np.random.default_rng(7).standard_normal((dims, dims)))
    return q * np.sign(np.diag(r))


def units(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt((vectors * vectors).sum(axis=1))[:, None]


def nearest_lists(rows: np.ndarray, centres: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` nearest centres of each vector, nearest first."""
    far = (centres * centres).sum(axis=1) - 2 * rows @ centres.T
    return np.argsort(far, axis=1, kind="stable")[:, :n]


def fit_lists(sample: np.ndarray, lists: int, top: int) -> tuple[np.ndarray, int]:
    """Centres by k-means, and how many lists a query must visit for RECALL."""
    rng = np.random.default_rng(7)
    centres = sample[rng.choice(len(sample), min(lists, len(sample)), replace=False)]
    home = np.zeros(len(sample), np.int64)
    for _ in range(6):
        for a in range(0, len(sample), 8192):
            home[a:a + 8192] = nearest_lists(sample[a:a + 8192], centres, 1)[:, 0]
        size = np.bincount(home, minlength=len(centres))
        for k in np.flatnonzero(size):
            centres[k] = sample[home == k].mean(axis=0)
    asked = rng.choice(len(sample), min(SAMPLE_QUERIES, len(sample)), replace=False)
    alike = sample[asked] @ sample.T
    alike[np.arange(len(asked)), asked] = -np.inf
    found = np.argsort(-alike, axis=1)[:, :min(top, len(sample) - 1)]
    place = np.argsort(nearest_lists(sample[asked], centres, len(centres)), axis=1)
    visited = np.take_along_axis(place, home[found], axis=1)
    return centres, int(np.quantile(visited, RECALL, method="higher")) + 1 if visited.size else 1


def scan(rows: np.ndarray, queries: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, row) that hold each query's ``top`` nearest rows, as far as the tests
    go, and few others. Both are rotated vectors of length one."""
    dims = rows.shape[1]
    blocks = [slice(a, a + COLUMN_BLOCK) for a in range(0, dims, COLUMN_BLOCK)]
    columns = [np.ascontiguousarray(rows[:, b]) for b in blocks]

    def between(at: int) -> np.ndarray:
        values, asked = columns[at], queries[:, blocks[at]]
        return (asked * asked).sum(axis=1)[:, None] + (values * values).sum(axis=1) - 2 * asked @ values.T

    so_far = between(0)
    if len(rows) <= top:
        return tuple(x.ravel() for x in np.indices(so_far.shape))

    def bound(so_far: np.ndarray) -> np.ndarray:
        # The whole distances of those that are nearest so far bound the distance to look within.
        near = np.argpartition(so_far, top - 1, axis=1)[:, :top]
        return np.square(rows[near] - queries[:, None]).sum(axis=2).max(axis=1) + 1e-5

    def passes(so_far: np.ndarray, limit: np.ndarray, seen: int) -> np.ndarray:
        width = 1 + TEST_WIDTH / seen ** 0.5 if seen < dims else 1
        return so_far <= limit * (width ** 2 * seen / dims)

    # While most candidates pass, whole blocks are cheaper than picking rows.
    at, seen, limit = 1, columns[0].shape[1], bound(so_far)
    kept = passes(so_far, limit[:, None], seen)
    while at < len(blocks) and np.count_nonzero(kept) > kept.size * DENSE_SHARE:
        so_far += between(at)
        seen += columns[at].shape[1]
        limit = np.minimum(limit, bound(so_far))
        kept &= passes(so_far, limit[:, None], seen)
        at += 1
    query, row = np.nonzero(kept)
    so_far = so_far[query, row]
    for block, values in zip(blocks[at:], columns[at:]):
        so_far = so_far + np.square(values[row] - queries[query, block]).sum(axis=1)
        seen += values.shape[1]
        kept = passes(so_far, limit[query], seen)
        query, row, so_far = query[kept], row[kept], so_far[kept]
    order = np.lexsort([so_far, query])
    place = np.arange(len(order)) - np.searchsorted(query[order], query[order])
    # Rounding may part equal distances, so those next to the last one stay too.
    last = np.full(len(queries), np.inf, so_far.dtype)
    at_top = order[place == top - 1]
    last[query[at_top]] = so_far[at_top]
    kept = so_far <= last[query] + 1e-5
    return query[kept], row[kept]


def _matrix(column: pa.ChunkedArray | pa.Array, dims: int) -> np.ndarray:
    """Lists of numbers as rows of a matrix; shorter ones end in zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    size = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), dims))
    out[np.arange(dims) < size[:, None]] = column.flatten().to_numpy()
    return out


def nearest_vectors(embeddings: DataFrame, every: int = 50, top: int = 5) -> DataFrame:
    """For each row of (vec_id, embedding) whose id is divisible by ``every`` the ``top``
    other rows with the largest cosine: query_id, rank, vec_id and score, computed in double
    precision from the vectors as given; ties go to the smaller id. Some true neighbours
    may be missing (see RECALL).

    Vectors that are null, all zero, or hold null or non-finite components take no part,
    nor do rows without id. Vectors shorter than the longest end in zeros. Repeated rows
    count once; a row with the query's id isn't its match. Fewer rows give shorter lists,
    an empty table none. Equal vectors are searched once: of a group of copies only the
    smallest ids can be among the nearest."""
    rows = embeddings.filter(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))
    rows = rows.withColumns({"key": F.xxhash64("vector"), "key2": F.xxhash64(F.lit(1), "vector")})
    # Ids of a group of copies, smallest first: one more than asked for, as one may be the query.
    smallest = Window.partitionBy("key", "key2").orderBy("vec_id")
    different = cut_lineage(
        rows.dropDuplicates(["vec_id", "key", "key2"]).withColumn("n", F.row_number().over(smallest)).filter(F.col("n") <= top + 1)
        .groupBy("key", "key2").agg(F.first("vector").alias("vector"), F.array_sort(F.collect_list("vec_id")).alias("ids")))
    asked = rows.filter(F.col("vec_id") % every == 0).select("vec_id", "key", "key2").distinct()
    count, dims = different.agg(F.count("*"), F.max(F.size("vector"))).first()
    result = "query_id long, rank int, vec_id long, score double"
    if not count:
        return embeddings.sparkSession.createDataFrame([], result)

    turn = rotation(dims)
    share = min(1.0, SAMPLE_ROWS / count)
    sample = different.filter(F.pmod("key2", F.lit(1 << 20)) <= int(share * (1 << 20))).select("vector").toArrow()
    sample = units(_matrix(sample["vector"], dims)) @ turn
    sample = sample[np.lexsort(sample.T)]
    centres, visits = fit_lists(sample, min(MAX_LISTS, -(-count // LIST_ROWS)), top) if len(sample) else (np.zeros((1, dims)), 1)

    def with_lists(n: int):
        def choose(batches):
            for batch in batches:
                near = nearest_lists(units(_matrix(batch["vector"], dims)) @ turn, centres, n).astype(np.int32)
                lists = pa.ListArray.from_arrays(np.arange(len(near) + 1, dtype=np.int32) * near.shape[1], near.ravel())
                yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, "lists"])
        return choose

    schema = "key long, key2 long, vector array<double>, ids array<long>, lists array<int>"
    stored = different.mapInArrow(with_lists(1), schema).withColumn("list", F.explode("lists")).drop("lists")
    queries = different.join(asked.select("key", "key2").distinct(), ["key", "key2"], "left_semi").mapInArrow(
        with_lists(visits), schema).select("key", "key2", "vector", F.explode("lists").alias("list"))
    stored, queries = cut_lineage(stored), cut_lineage(queries)

    # Long lists, and lists with many queries, are split. There are at most MAX_LISTS of them.
    sizes = F.broadcast(stored.groupBy("list").count().select("list", F.ceil(F.col("count") / CELL_ROWS).cast("int").alias("parts"))
                        .join(queries.groupBy("list").count().select(
                            "list", F.ceil(F.col("count") / CELL_QUERIES).cast("int").alias("blocks")), "list"))
    one_of = lambda n: F.pmod("key2", n).cast("int")
    all_of = lambda n: F.explode(F.sequence(F.lit(1), n)) - 1
    stored = stored.join(sizes, "list").withColumn("part", one_of(F.col("parts"))).select(
        "ids", "vector", "list", "part", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    queries = queries.join(sizes, "list").withColumn("block", one_of(F.col("blocks"))).select(
        "key", "key2", "vector", "list", "block", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))

    def compare(near: pa.Table, wanted: pa.Table) -> pa.Table:
        rows, queries = _matrix(near["vector"], dims), _matrix(wanted["vector"], dims)
        query, row = scan((units(rows) @ turn).astype(np.float32), (units(queries) @ turn).astype(np.float32), top + 1) \
            if len(rows) and len(queries) else (np.zeros(0, int),) * 2
        length = lambda x: np.sqrt((x * x).sum(axis=1))
        score = (queries[query] * rows[row]).sum(axis=1) / (length(queries)[query] * length(rows)[row])
        return pa.table({"key": wanted["key"].take(pa.array(query)), "key2": wanted["key2"].take(pa.array(query)),
                         "ids": near["ids"].take(pa.array(row)), "score": score})

    cell = ["list", "part", "block"]
    met = stored.groupBy(*cell).cogroup(queries.groupBy(*cell)).applyInArrow(
        compare, "key long, key2 long, ids array<long>, score double")
    best = Window.partitionBy("key", "key2").orderBy(F.desc("score"), "vec_id")
    found = (met.select("key", "key2", "score", F.explode("ids").alias("vec_id"))
             .withColumn("n", F.row_number().over(best)).filter(F.col("n") <= top + 1)
             .groupBy("key", "key2").agg(F.collect_list(F.struct("n", "vec_id", "score")).alias("found")))
    # Many queries may be copies of one vector; salts spread them over tasks.
    salts = 32
    found = found.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    asked = asked.select(F.col("vec_id").alias("query_id"), "key", "key2", F.pmod(F.hash("vec_id"), F.lit(salts)).alias("salt"))
    others = F.filter(F.array_sort("found"), lambda x: x["vec_id"] != F.col("query_id"))
    ranked = asked.join(found, ["key", "key2", "salt"]).select("query_id", F.posexplode(F.slice(others, 1, top)).alias("at", "x"))
    return ranked.select("query_id", (F.col("at") + 1).alias("rank"), "x.vec_id", "x.score")
