"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Candidates come from the binary Golay code, whose 4096 codewords put every
23-bit word within three bits of exactly one of them. The fingerprint is cut in
three segments of 22, 21 and 21 bits. Three differing bits leave two segments
with at most one error each, and a word with one error decodes to one of the
few codewords near the original. So each fingerprint is filed under the
codewords of its segments, two at a time, and looked up under all codewords
that one error could give.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, chain

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.rows import KEY, join_one, one_per_key, restored, set_aside, with_key
from fleetlens.session import cut_lineage

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
WIDTHS = (22, 21, 21)


def fingerprint(text: str | None, n: int = SHINGLE_WORDS) -> int:
    """The signed 64-bit SimHash of a text: a bit is set if it is set in over half the
    hashes of all runs of ``n`` words; 0 for a text without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined, ends = b" ".join(words), [e - 1 for e in accumulate(len(w) + 1 for w in words)]
    starts = [0, *(e + 1 for e in ends[: max(0, len(words) - n)])]
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, ends[min(n, len(words)) - 1:])], ">u8")
    for at in range(0, len(hashes), 65536):
        part = hashes[at:at + 65536]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes)).tobytes(), "big", signed=True)


def _golay_errors() -> np.ndarray:
    """For each syndrome of the [23, 12] Golay code the error pattern of up to three bits."""
    errors = np.zeros(2048, np.int64)
    bits = [1 << i for i in range(23)]
    patterns = [0, *bits, *(a | b for a in bits for b in bits if a < b),
                *(a | b | c for a in bits for b in bits if a < b for c in bits if b < c)]
    patterns = np.array(patterns)
    errors[_syndrome(patterns)] = patterns
    return errors


def _syndrome(words: np.ndarray) -> np.ndarray:
    """The remainders of the words, as polynomials, by the code's generator."""
    rest = words.copy()
    for i in range(22, 10, -1):
        rest ^= np.where(rest >> i & 1, 0b110001110101 << (i - 11), 0)
    return rest


_ERRORS = _golay_errors()


def nearest_codeword(words: np.ndarray) -> np.ndarray:
    """The numbers (0 to 4095) of the codewords nearest to 23-bit words."""
    return (words ^ _ERRORS[_syndrome(words)]) >> 11


def _near(words: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The codewords of each word and of its neighbours at one bit, at most six
    different ones: sorted with repeats, and which of them are first occurrences."""
    found = np.sort(np.stack([nearest_codeword(words ^ e) for e in [0, *(1 << i for i in range(width))]], axis=1))
    return found, np.diff(found, axis=1, prepend=-1) != 0


def bucket_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Look-up keys of signed fingerprints: (position in ``prints``, key, whether the
    print is also filed there). Two prints at three bits or fewer meet in a key
    under which one of them is filed."""
    bits, segments = prints.view(np.uint64), []
    for width in WIDTHS:
        segments.append((bits & np.uint64((1 << width) - 1)).astype(np.int64))
        bits = bits >> np.uint64(width)
    exact = [nearest_codeword(s) for s in segments]
    near = [_near(s, w) for s, w in zip(segments, WIDTHS)]
    out = []
    # One error at most in the first two segments; else two there, which leaves one beyond that segment.
    for pair, (a, b) in enumerate(((0, 1), (1, 2), (0, 2))):
        home = pair << 24 | exact[a] << 12 | exact[b]
        rows_a, col_a = np.nonzero(near[a][1])
        of_a = near[a][0][rows_a, col_a]
        if pair == 0:
            both = near[b][1][rows_a]
            i, j = np.nonzero(both)
            rows, keys = rows_a[i], of_a[i] << 12 | near[b][0][rows_a[i], j]
        else:
            rows_b, col_b = np.nonzero(near[b][1])
            of_b = near[b][0][rows_b, col_b]
            other = of_b != exact[b][rows_b]
            rows = np.concatenate([rows_a, rows_b[other]])
            keys = np.concatenate([of_a << 12 | exact[b][rows_a], exact[a][rows_b[other]] << 12 | of_b[other]])
        keys = keys | pair << 24
        out.append((rows, keys, keys == home[rows]))
    return tuple(np.concatenate(x) for x in zip(*out))


def _filed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch.column(0).to_numpy(zero_copy_only=False)
        for at in range(0, len(prints), 4096):
            part = prints[at:at + 4096]
            rows, keys, home = bucket_keys(part)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(part[rows]), pa.array(home)],
                                             ["key", "print", "home"])


def _forest(homes: np.ndarray, others: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect what is connected in one bucket, without listing all pairs:
    whatever a print has reached isn't compared within that component again."""
    left = homes
    while len(left):
        queue, left, mine = [left[0]], left[1:], []
        while queue:
            at = queue.pop()
            mine.append(at)
            met = np.bitwise_count(left ^ at) <= MAX_BITS
            if met.any():
                yield np.full(met.sum(), at), left[met]
                queue.extend(left[met])
                left = left[~met]
        rest = others
        for at in mine:
            if not len(rest):
                break
            met = np.bitwise_count(rest ^ at) <= MAX_BITS
            if met.any():
                yield np.full(met.sum(), at), rest[met]
                rest = rest[~met]


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within buckets, from rows sorted by key with the filed prints first. Of a
    bucket that spans batches only the filed prints are held."""
    held = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool))
    for batch in chain(batches, [None]):
        if batch is None:
            key, prints, home = held
            done = len(key)
        else:
            new = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            key, prints, home = (np.concatenate([a, b]) for a, b in zip(held, new))
            done = np.searchsorted(key, key[-1]) if len(key) else 0
            if len(key) - done > 100_000 and not home[-1]:  # all filed prints of the last bucket are here
                held = tuple(x[done:][home[done:]] for x in (key, prints, home))
                done = len(key)
            else:
                held = (key[done:], prints[done:], home[done:])
        key, prints, home = key[:done], prints[:done], home[:done]
        if not len(key):
            continue
        first = np.flatnonzero(np.diff(key, prepend=key[0] - 1))
        size, homes = np.diff(first, append=len(key)), np.add.reduceat(home.astype(np.int64), first)
        single = np.repeat(np.where(homes == 1, first, -1), size)
        filed = prints[single]
        met = (single >= 0) & (filed != prints) & (np.bitwise_count(filed ^ prints) <= MAX_BITS)
        links = [(filed[met], prints[met])]
        for at, n, h in zip(*(x[homes > 1] for x in (first, size, homes))):
            links.extend(_forest(prints[at:at + h], prints[at + h:at + n]))
        a, b = (np.concatenate(x) for x in zip(*links))
        yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])


def connected(links: DataFrame) -> DataFrame:
    """The components of a graph of links (a, b), as (node, root), root being the
    smallest node. Each round hangs the larger neighbours of every node below its
    smallest one, then does so with the smaller ones, until nothing changes."""
    def hang(edges: DataFrame, larger: bool) -> DataFrame:
        both = edges.union(edges.select("b", "a")) if larger else edges.select("b", "a")
        both = both.toDF("at", "to")
        least = both.groupBy("at").agg(F.least(F.min("to"), F.col("at")).alias("least"))
        hung = both.join(least, "at")
        hung = hung.filter("to > at") if larger else hung.withColumn("to", F.explode(F.array("to", "at")))
        return hung.filter("least < to").select(F.col("least").alias("a"), F.col("to").alias("b")).distinct()

    state = lambda e: tuple(e.select(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
    edges = cut_lineage(links.distinct())
    before, now = None, state(edges)
    while before != now:
        edges = cut_lineage(hang(hang(edges, larger=True), larger=False), replaces=edges)
        before, now = now, state(edges)
    return edges.select(F.col("b").alias("node"), F.col("a").alias("root"))


def group_near_duplicates(docs: DataFrame) -> DataFrame:
    """Fingerprint and component of every row of (doc_id, text): KEY, doc_id,
    fingerprint, root (its component's smallest fingerprint) and component_id, the
    smallest doc_id of the component.

    Documents link when their fingerprints differ in three bits or fewer. Texts
    without words, null ones too, have fingerprint 0 and link like any other. A
    null doc_id belongs to a component but never names one."""
    printed = F.pandas_udf(lambda texts: pd.Series([fingerprint(t) for t in texts], dtype="int64"), "bigint")
    keyed = with_key(docs.select("doc_id", "text"), "doc_id", "text")
    prints = cut_lineage(keyed.select(*KEY, "doc_id", printed("text").alias("print")))
    filed = prints.select("print").distinct().mapInArrow(_filed, "key long, print long, home boolean")
    sorted_buckets = filed.repartition("key").sortWithinPartitions("key", F.desc("home"))
    roots = connected(sorted_buckets.mapInArrow(_linked, "a long, b long"))
    # One row per fingerprint, so that a large group of copies is one row until the end.
    rooted = cut_lineage(prints.groupBy("print").agg(F.min("doc_id").alias("first"), F.count("*").alias("rows")).join(
        roots, F.col("print") == F.col("node"), "left").select(
        "print", "first", "rows", F.coalesce("root", "print").alias("root")))
    names = cut_lineage(rooted.groupBy("root").agg(F.min("first").alias("component_id"), F.count("*").alias("prints")))
    named = cut_lineage(join_one(rooted, names, "root", "prints").select("print", "root", "component_id", "rows"))
    return join_one(prints, named, "print", "rows").select(
        *KEY, "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "root", "component_id")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest doc_id,
    a null doc_id coming last. All columns stay."""
    groups = group_near_duplicates(docs)
    kept = groups.groupBy("root").agg(F.min(F.struct(
        F.col("doc_id").isNull().alias("unnamed"), "doc_id", *KEY)).alias("first")).select(*[f"first.{k}" for k in KEY])
    rows = with_key(set_aside(docs, "doc_id", "text"), "doc_id", "text").join(cut_lineage(kept), KEY, "left_semi")
    return restored(one_per_key(rows), docs.columns, "doc_id", "text")
