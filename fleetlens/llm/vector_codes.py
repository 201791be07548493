"""Compressing vectors to short codes with codebooks learned by ball k-means.

Vectors are cut into parts, and each part is replaced by the number of the nearest entry
of that position's codebook. The parts of an entry lie in a ball around it, as wide as
its farthest part. By the triangle inequality only entries less than twice that radius
away can take parts from it: its neighbours. Parts in the stable core, closer to their
entry than half the way to its nearest neighbour, stay without a look at any other. The
others lie in rings around the entry, and a ring tells which neighbours can be nearer.
All arithmetic is on whole numbers, so the codes are those of plain k-means.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from fleetlens.session import cut_lineage

SCALE = 1024
PARTS = 4
ENTRIES = 256
ROUNDS = 4
#: Products of numbers below this are exact as floats, which multiply faster.
EXACT_FLOATS = 1 << 23


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of ``a`` to all rows of ``b``, exactly."""
    number = np.float64 if max(np.abs(a).max(initial=0), np.abs(b).max(initial=0)) < EXACT_FLOATS else np.int64
    a, b = a.astype(number), b.astype(number)
    return ((a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * (a @ b.T)).astype(np.int64)


def reassign(parts: np.ndarray, entry: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each part's nearest entry, ties to the lower number, and its squared distance.
    ``entry`` is any entry for each part, best the one that was nearest before."""
    entry = entry.copy()
    distance = np.square(parts - book[entry]).sum(axis=1)
    between = _squares(book, book)
    order = np.argsort(between, axis=1, kind="stable")
    apart = np.take_along_axis(between, order, axis=1)
    members = np.argsort(entry, kind="stable")
    bounds = np.searchsorted(entry[members], np.arange(len(book) + 1))
    for i in np.flatnonzero(np.diff(bounds)):
        ball = members[bounds[i]:bounds[i + 1]]
        neighbours = np.searchsorted(apart[i], 4 * distance[ball].max(), side="right")
        # How many entries, the own one included, lie near enough for a part of each ring.
        ring = np.searchsorted(apart[i, :neighbours], 4 * distance[ball], side="right")
        # Rings are taken together up to 2, 4, 8 ... entries; those with the own one alone are the core.
        width = np.ceil(np.log2(np.maximum(ring, 1))).astype(int)
        for w in np.unique(width[width > 0]):
            moving = ball[width == w]
            near = np.sort(order[i, :min(1 << w, neighbours)])
            found = _squares(parts[moving], book[near])
            best = found.argmin(axis=1)
            entry[moving], distance[moving] = near[best], found[np.arange(len(moving)), best]
    return entry, distance


def whole_numbers(embeddings: DataFrame) -> DataFrame:
    """vec_id, label and vector, with every component x as floor(1024 * x). Rows whose vector
    is null or holds null or non-finite components are left out."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")))
    return embeddings.filter(F.col("embedding").isNotNull() & finite).select(
        F.col("vec_id").cast("long"), "label",
        F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("long")).alias("vector"))


def _first_vectors(rows: DataFrame, n: int) -> list[list[int]]:
    """The vectors of the ``n`` smallest ids in order; those without id come last."""
    order = F.col("vec_id").asc_nulls_last()
    ids = [r[0] for r in rows.select("vec_id").orderBy(order).limit(n).collect()]
    if ids and ids[-1] is not None:
        rows = rows.filter(F.col("vec_id") <= ids[-1])
    return [r[0] for r in rows.orderBy(order, "vector").limit(n).select("vector").collect()]


def learn_codes(embeddings: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """Codebooks for (vec_id, label, embedding) and each row's codes: vec_id, label, codes (the
    number of the entry for each part) and error (the squared distances added up), and
    the codebooks as an array by part, entry and position within the part.

    The codebooks start from the ENTRIES smallest ids (fewer rows, fewer entries) and are
    refined in ROUNDS rounds: assign all parts, then move each entry to the mean of its
    parts, rounded down; entries without parts stay. Vectors shorter than the longest,
    or than a multiple of PARTS, end in zeros. Repeated rows count each time. Components
    must lie within +-100,000. Each round reads and writes all vectors once; only sums by
    entry reach the driver."""
    rows = whole_numbers(embeddings)
    longest = rows.agg(F.max(F.size("vector"))).first()[0] or 1
    dims = -(-longest // PARTS)
    fill = F.array_repeat(F.lit(0).cast("long"), F.lit(dims * PARTS) - F.size("vector"))
    rows = rows.withColumn("vector", F.concat("vector", fill))
    first = np.array(_first_vectors(rows, ENTRIES), np.int64).reshape(-1, PARTS, dims)
    books = first.transpose(1, 0, 2).copy()

    kept = rows.select("vec_id", "label", "vector", F.array_repeat(F.lit(0), PARTS).alias("codes"))
    schema = StructType([*(StructField(f.name, f.dataType) for f in kept.schema),
                         StructField("error", LongType()), StructField("sums", ArrayType(LongType()))])

    def assign(books: np.ndarray):
        """Assign each vector's parts; a task's last row holds its sums by part and entry."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((*books.shape[:2], dims + 1), np.int64)
            empty = None
            for batch in batches:
                empty = batch.slice(0, 0)
                n = batch.num_rows
                vectors = batch["vector"].flatten().to_numpy().reshape(n, PARTS, dims)
                codes = batch["codes"].flatten().to_numpy().reshape(n, PARTS).astype(np.int64)
                error = np.zeros(n, np.int64)
                for p in range(PARTS if n else 0):
                    codes[:, p], distance = reassign(vectors[:, p], codes[:, p], books[p])
                    error += distance
                    np.add.at(sums[p, :, :dims], codes[:, p], vectors[:, p])
                    sums[p, :, dims] += np.bincount(codes[:, p], minlength=books.shape[1])
                lists = pa.ListArray.from_arrays(np.arange(n + 1, dtype=np.int32) * PARTS, codes.astype(np.int32).ravel())
                yield pa.RecordBatch.from_arrays(
                    [batch["vec_id"], batch["label"], batch["vector"], lists, pa.array(error), pa.nulls(n, pa.list_(pa.int64()))],
                    schema.names)
            if empty is not None:
                total = pa.array([sums.ravel()], pa.list_(pa.int64()))
                types = [*(empty[c].type for c in ("vec_id", "label", "vector")), pa.list_(pa.int32()), pa.int64()]
                yield pa.RecordBatch.from_arrays([*(pa.nulls(1, t) for t in types), total], schema.names)
        return run

    written = None
    for step in range(ROUNDS + 1):
        written = cut_lineage(kept.mapInArrow(assign(books), schema), replaces=written)
        kept = written.filter("sums IS NULL").select("vec_id", "label", "vector", "codes")
        if step < ROUNDS:
            totals = written.filter("sums IS NOT NULL").select(F.posexplode("sums").alias("at", "x")).groupBy("at").agg(F.sum("x"))
            found = np.zeros(books.shape[0] * books.shape[1] * (dims + 1), np.int64)
            for at, total in totals.collect():
                found[at] = total
            found = found.reshape(*books.shape[:2], dims + 1)
            used = found[:, :, dims] > 0
            books[used] = found[used][:, :dims] // found[used][:, dims:]
    return written.filter("sums IS NULL").select("vec_id", "label", "codes", "error"), books


def codebook_digest(books: np.ndarray) -> str:
    """SHA-256 of all entries' components in order, as decimal text joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def vector_codes(embeddings: DataFrame) -> DataFrame:
    """Each vector's code as hexadecimal digits, two for each part, its error, the errors of
    all rows with the same label added up, and a checksum of the codebooks. No rows give none."""
    coded, books = learn_codes(embeddings)
    # Labels may be few, so salts spread a common one over tasks.
    salts = 32
    label = [F.col("label").isNull().alias("no_label"), F.coalesce(F.col("label").cast("string"), F.lit("")).alias("label")]
    sums = coded.groupBy(*label).agg(F.sum("error").alias("label_error")).withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    code = F.lower(F.array_join(F.transform("codes", lambda c: F.lpad(F.hex(c), 2, "0")), ""))
    rows = coded.select("vec_id", code.alias("code"), "error", *label, F.pmod(F.hash("vec_id"), F.lit(salts)).alias("salt"))
    return rows.join(sums, ["no_label", "label", "salt"]).select(
        "vec_id", "code", "error", "label_error", F.lit(codebook_digest(books)).alias("codebooks_sha256"))
