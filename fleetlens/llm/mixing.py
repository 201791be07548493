"""Mixing sources to target weights.

The words of each source are packed into fixed-length blocks, and the mix is a
row of slots, each taking one block. How many slots of an output shard a source
gets is random: a multinomial draw, given that each source's slots add up to
its target. A pseudorandom permutation of the source's block numbers decides
which block a slot takes; slots and blocks then join on the block number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.rows import KEY, one_per_key, restored, set_aside, text_words, with_key
from fleetlens.session import cut_lineage

WORD_GAP = r"[\x20\x09-\x0D]+"
WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
BLOCK_WORDS = 1024
SHARD_SLOTS = 1024

#: Running sums within a source are taken per group of rows and then over the
#: groups, so that no task sorts all rows of a large source.
SUM_GROUPS = 4096
SLOT_GROUP = 4096


def permuted(df: DataFrame, index: str, n: str, seed: Column, rounds: int = 3) -> DataFrame:
    """Replace ``index`` (0 to n - 1) by its place in a pseudorandom permutation of
    those numbers. Each round shifts all numbers and then mixes those below the
    largest square m * m as pairs of digits (x, y) -> (y, x + hash(y)), so each
    round, and the whole, is one-to-one."""
    for r in range(rounds):
        df = df.withColumns({
            "_m": F.floor(F.sqrt(F.col(n))).cast("long"),
            "_i": F.pmod(F.col(index) + F.pmod(F.xxhash64(seed, F.lit(r)), F.col(n)), F.col(n)),
        }).withColumns({"_x": F.expr("_i div _m"), "_y": F.col("_i") % F.col("_m")})
        mixed = F.col("_y") * F.col("_m") + F.pmod(
            F.col("_x") + F.pmod(F.xxhash64(F.col("_y"), seed, F.lit(r)), F.col("_m")), F.col("_m"))
        df = df.withColumn(index, F.when(F.col("_i") < F.col("_m") * F.col("_m"), mixed).otherwise(F.col("_i")))
    return df.drop("_m", "_i", "_x", "_y")


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add each source's ``target`` number of words to rows of (source, source_size).

    Sources in code-point order, null last, take the weights in turn and share
    the sum of all sizes by weight. No target exceeds ``max_repeats`` times its
    source; what is over goes to the other sources by weight. With sources
    ordered by ceiling / weight, those before the right cut are full and the
    rest share one level per weight, which is the highest level of any cut.
    The windows run over one row per source."""
    everything = Window.partitionBy()
    fullest = Window.orderBy("_ratio", "_rank").rowsBetween(Window.unboundedPreceding, -1)
    ranked = sources.withColumn("_rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
    ranked = ranked.withColumns({
        "_weight": F.get(F.array(*map(F.lit, weights)), ((F.col("_rank") - 1) % len(weights)).cast("int")),
        "_ceiling": F.col("source_size") * max_repeats,
    }).withColumn("_ratio", F.col("_ceiling") / F.col("_weight"))
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("_ceiling").over(fullest), F.lit(0)))
             / (F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(fullest), F.lit(0))))
    return (ranked.withColumn("_level", level)
            .withColumn("_level", F.max("_level").over(everything))
            .withColumn("target", F.least(F.col("_ceiling").cast("double"), F.col("_level") * F.col("_weight")))
            .select("source", "source_size", "target"))


def place_documents(docs: DataFrame) -> DataFrame:
    """Size and place of every row of (doc_id, text, source): KEY, doc_id, source,
    size in words, and ``start``, the row's first word in the chain of all words
    of its source. Rows without words have no start. The order within a source
    is that of the content hashes, so reruns agree."""
    sized = cut_lineage(with_key(docs.select("doc_id", "text", "source"), "doc_id", "source", "text").select(
        *KEY, "doc_id", "source", F.size(text_words(F.col("text"), WORD_GAP)).cast("long").alias("size"),
        F.pmod(F.col(KEY[0]), F.lit(SUM_GROUPS)).alias("_group")))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    groups = sized.groupBy("source", "_group").agg(F.sum("size").alias("_words"))
    groups = groups.withColumn("_first", F.coalesce(
        F.sum("_words").over(before.partitionBy("source").orderBy("_group")), F.lit(0)))
    rows = sized.withColumn("_within", F.coalesce(
        F.sum("size").over(before.partitionBy("source", "_group").orderBy(*KEY)), F.lit(0)))
    placed = rows.alias("r").join(
        groups.alias("g"), F.col("r.source").eqNullSafe(F.col("g.source")) & (F.col("r._group") == F.col("g._group")))
    return placed.select(*[f"r.{c}" for c in (*KEY, "doc_id", "source", "size")],
                         F.when(F.col("size") > 0, F.col("_first") + F.col("_within")).alias("start"))


def draw_slots(targets: DataFrame, block_words: int = BLOCK_WORDS, shard_slots: int = SHARD_SLOTS,
               seed: int = 1) -> DataFrame:
    """The slots of the mix: shard, slot, source, block and the words taken of it.

    A source with a target of 2.4 times its size has all its blocks twice and
    0.4 of them, in permuted order, once more; its last slot is cut so that its
    words meet the target. A permutation of all slots deals them to the shards,
    which makes each shard's counts a multinomial draw given the totals."""
    everything = Window.partitionBy()
    earlier = Window.orderBy(F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    per_source = (
        targets.filter("source_size > 0").withColumn("_quota", F.round("target").cast("long"))
        .withColumns({"_blocks": F.ceil(F.col("source_size") / block_words),
                      "_full": F.expr(f"source_size div {block_words}"),
                      "_passes": F.expr("_quota div source_size")})
        .withColumn("_n", F.col("_passes") * F.col("_blocks")
                    + F.ceil((F.col("_quota") % F.col("source_size")) / block_words)).filter("_n > 0")
        .withColumns({"_before": F.coalesce(F.sum("_n").over(earlier), F.lit(0)),
                      "_all": F.sum("_n").over(everything)}))
    slots = (per_source
             .withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.expr(f"(_n - 1) div {SLOT_GROUP}"))))
             .repartition("source", "_chunk")
             .withColumn("_k", F.explode(F.sequence(
                 F.col("_chunk") * SLOT_GROUP, F.least(F.col("_n"), (F.col("_chunk") + 1) * SLOT_GROUP) - 1))))
    slots = slots.withColumns({
        "slot": F.col("_before") + F.col("_k"), "block": F.col("_k") % F.col("_blocks"),
        "_left": F.col("_quota") - F.expr(f"(_k div _blocks) * source_size + (_k % _blocks) * {block_words}")})
    slots = permuted(slots, "slot", "_all", F.lit(seed))
    inner = permuted(slots.filter("block < _full"), "block", "_full", F.xxhash64("source", F.lit(seed)))
    # The short block at a source's end comes last in each pass.
    last = slots.filter("block = _full")
    return inner.unionByName(last).select(
        F.expr(f"slot div {shard_slots}").alias("shard"), "slot", "source", "block",
        F.least(F.lit(block_words).cast("long"), F.col("_left")).alias("words"))


def mix_pieces(placed: DataFrame, slots: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Join slots and blocks on the block number. One row per slot and document in
    it: KEY, shard, slot, ``first`` word within the document and ``words``."""
    covered = placed.filter("size > 0").withColumn(
        "block", F.explode(F.expr(f"sequence(start div {block_words}, (start + size - 1) div {block_words})")))
    joined = covered.alias("d").join(
        slots.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source")) & (F.col("d.block") == F.col("s.block")))
    begin = F.greatest(F.col("start"), F.col("d.block") * block_words)
    end = F.least(F.col("start") + F.col("size"), F.col("d.block") * block_words + F.col("words"))
    return (joined.select(*KEY, "start", "size", "shard", "slot", (begin - F.col("start")).alias("first"),
                          (end - begin).alias("words")).filter("words > 0"))


def mix_plan(docs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Placed rows, targets and pieces of the mix of (doc_id, text, source)."""
    placed = cut_lineage(place_documents(docs))
    targets = source_targets(placed.groupBy("source").agg(F.sum("size").alias("source_size")))
    # Written first, since Spark would otherwise repeat the permutations in each filter of the join.
    return placed, targets, mix_pieces(placed, cut_lineage(draw_slots(targets)))


def mixed_sizes(docs: DataFrame) -> DataFrame:
    """What the mix takes of every document: doc_id, source, size, source_size,
    target (its source's) and taken, in words, repeats counted.

    One row per input row. Null and empty texts have size 0 and are never taken;
    a null source is a source of its own; repeated rows are separate documents;
    an empty table gives no rows. No row is taken more than three times over."""
    placed, targets, pieces = mix_plan(docs)
    taken = pieces.groupBy(*KEY, "start").agg(F.sum("words").alias("taken"))
    sized = placed.join(taken, [*KEY, "start"], "left")
    return sized.alias("d").join(targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source"))).select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "d.source")


def mix_documents(docs: DataFrame) -> DataFrame:
    """The mix itself, as documents: each row is what one slot takes of one document,
    with the document's other columns, and n_chars, if there is one, set anew.
    A document that lies within a block comes whole; one that spans blocks comes
    in pieces, cut between words. Null texts and texts without words are left out."""
    _, _, pieces = mix_plan(docs)
    # Rows that agree in id, source and text share a key: each piece is then cut from the one text.
    wanted = pieces.groupBy(*KEY).agg(F.collect_list(F.struct("slot", "first", "words", "size")).alias("_pieces"))
    texts = one_per_key(with_key(set_aside(docs, "doc_id", "source", "text"), "doc_id", "source", "text"))
    words = F.expr(r"regexp_extract_all(text, '[^\\x20\\x09-\\x0D]+[\\x20\\x09-\\x0D]*', 0)")
    cut = (texts.join(wanted, KEY)
           .withColumn("_words", F.when(F.exists("_pieces", lambda p: p["words"] < p["size"]), words))
           .withColumn("_piece", F.explode("_pieces"))
           .withColumn("text", F.when(F.col("_piece.words") == F.col("_piece.size"), F.col("text")).otherwise(
               F.array_join(F.slice("_words", (F.col("_piece.first") + 1).cast("int"),
                                    F.col("_piece.words").cast("int")), ""))))
    mixed = restored(cut, docs.columns, "doc_id", "source", "text")
    if "n_chars" in docs.columns:
        mixed = mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return mixed
