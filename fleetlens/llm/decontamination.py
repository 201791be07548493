"""Benchmark decontamination by winnowing.

A window is ten consecutive words of a benchmark item. Of every ten words, both
sides keep the smallest of the six five-word hashes in them, so a shared window
always leaves a shared fingerprint. Documents that share one are looked at
again: each shared fingerprint is extended word by word to both sides and counts
when it grows to a whole window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.rows import KEY, lower_ascii, one_per_key, restored, set_aside, text_words, with_key
from fleetlens.session import cut_lineage

WORD_GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WINDOW = 10
GRAM = 5


def words_of(text: Column) -> Column:
    """Runs of ASCII letters and digits and of all other characters beyond ASCII,
    with A-Z in lower case."""
    return text_words(lower_ascii(text), WORD_GAP)


def with_minima(df: DataFrame, places: bool = False) -> DataFrame:
    """Add to rows with ``words`` the column ``_minima``: for every ten words in a row
    the smallest hash of the five-word runs in them. With ``places`` each minimum is
    a struct of the hash and the run's place, negated, so that of equal hashes the
    last is kept."""
    hashes = F.transform("words", lambda w: F.xxhash64(w))
    kind = "array<struct<print:bigint,before:int>>" if places else "array<bigint>"

    def gram(i: Column) -> Column:
        value = F.xxhash64(*[F.get("_hashes", i + k) for k in range(GRAM)])
        return F.struct(value.alias("print"), (-i).alias("before")) if places else value

    def least(i: Column) -> Column:
        return F.least(*[F.get("_grams", i + k) for k in range(WINDOW - GRAM + 1)])

    none = F.array().cast(kind)
    return (df.withColumn("_hashes", hashes)
            .withColumn("_grams", F.when(F.size("words") >= GRAM, F.transform(
                F.sequence(F.lit(0), F.size("words") - GRAM), gram)).otherwise(none))
            .withColumn("_minima", F.when(F.size("words") >= WINDOW, F.transform(
                F.sequence(F.lit(0), F.size("words") - WINDOW), least)).otherwise(none))
            .drop("_hashes", "_grams"))


def anchors(df: DataFrame) -> DataFrame:
    """The selected fingerprints of rows with ``words``, one row each: ``print``, its
    place ``at``, and ``around``, its five words with five more on either side
    (null beyond the ends)."""
    side = WINDOW - GRAM
    blanks = F.array_repeat(F.lit(None).cast("string"), side)
    # Windows with the same minimum follow each other. A plain explode would filter by the array's size
    # first and, for that, compute the array anew for each of its elements.
    fresh = F.filter("_minima", lambda m, i: (i == 0) | (m != F.get("_minima", i - 1)))
    return (with_minima(df, places=True).withColumn("_padded", F.concat(blanks, "words", blanks))
            .withColumn("_anchor", F.explode_outer(fresh)).filter("_anchor is not null")
            .withColumns({"print": F.col("_anchor.print"), "at": -F.col("_anchor.before")})
            .withColumn("around", F.slice("_padded", F.col("at") + 1, WINDOW + side))
            .drop("_anchor", "_minima", "_padded", "words"))


def runs_of(n: int) -> Column:
    """Every ``n`` consecutive ``words`` with their place: structs (at, n, run)."""
    def run(i: Column) -> Column:
        return F.struct(i.alias("at"), F.lit(n).alias("n"), F.concat_ws(" ", F.slice("words", i + 1, n)).alias("run"))

    return F.when(F.size("words") >= n, F.transform(F.sequence(F.lit(0), F.size("words") - n), run)).otherwise(
        F.array().cast("array<struct<at:int,n:int,run:string>>"))


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """How much of each document of (doc_id, text) lies in windows of the benchmark
    (item_id, text): KEY, doc_id, n_words, n_hit, n_items, item_ids and
    contaminated. One row per document row.

    An item of fewer than ten words is one window. Null texts have no words;
    items without words match nothing; repeated items count once, by item_id, and
    an item without an id marks words but isn't listed."""
    items = benchmark.select("item_id", words_of(F.col("text")).alias("words")).filter("size(words) > 0")
    items = cut_lineage(items)
    long_items, short_items = items.filter(F.size("words") >= WINDOW), items.filter(F.size("words") < WINDOW)
    # Nine lengths at most.
    lengths = sorted(r[0] for r in short_items.select(F.size("words")).distinct().collect())

    keyed = with_key(docs.select("doc_id", "text"), "doc_id", "text")
    scanned = with_minima(keyed.select(*KEY, "doc_id", words_of(F.col("text")).alias("words")))
    prints = F.array_distinct("_minima")
    item_prints = with_minima(long_items).select(F.explode_outer("_minima").alias("print"))
    if lengths:
        runs = F.transform(F.concat(*map(runs_of, lengths)), lambda r: F.xxhash64(r["run"]))
        prints = F.array_distinct(F.concat("_minima", runs))
        item_prints = item_prints.union(short_items.select(F.xxhash64(F.concat_ws(" ", "words"))))
    item_prints = cut_lineage(item_prints.distinct())
    scanned = scanned.select(*KEY, "doc_id", F.size("words").cast("long").alias("n_words"), prints.alias("_prints"))
    shared = (scanned.select(*KEY, "doc_id", "n_words", F.posexplode_outer("_prints").alias("_place", "print"))
              .join(item_prints.withColumn("_shared", F.lit(1)), "print", "left"))
    # Rows that agree in id and text are one row here, with their number, and are repeated below.
    sizes = cut_lineage(shared.groupBy(*KEY, "doc_id", "n_words").agg(
        F.max("_shared").alias("_shared"), F.count_if(F.coalesce("_place", F.lit(0)) == 0).alias("_rows")))

    suspects = one_per_key(keyed.join(sizes.filter("_shared = 1").select(*KEY), KEY, "left_semi"))
    suspects = suspects.select(*KEY, words_of(F.col("text")).alias("words"))
    side = WINDOW - GRAM
    # Written, since the filters below would each repeat the comparison within the join.
    # An item's repeated words give the same surroundings again and again; each is compared once.
    passages = anchors(long_items).select("item_id", "print", "around").distinct()
    met = cut_lineage(anchors(suspects).alias("d").join(passages.alias("i"), "print").select(
        *[f"d.{c}" for c in KEY], "item_id", "d.at",
        F.zip_with("d.around", "i.around", lambda a, b: F.coalesce(a == b, F.lit(False))).alias("_same")))
    reach = lambda part: F.coalesce(F.nullif(F.array_position(part, False), F.lit(0)) - 1, F.lit(side)).cast("int")
    met = met.filter(~F.array_contains(F.slice("_same", side + 1, GRAM), False)).withColumns({
        "_left": reach(F.reverse(F.slice("_same", 1, side))), "_right": reach(F.slice("_same", WINDOW + 1, side))})
    spans = met.filter(F.col("_left") + F.col("_right") + GRAM >= WINDOW).select(
        *KEY, "item_id", (F.col("at") - F.col("_left")).alias("start"), (F.col("at") + GRAM + F.col("_right")).alias("end"))
    if lengths:
        whole = short_items.select("item_id", F.concat_ws(" ", "words").alias("run"))
        short = suspects.select(*KEY, F.inline(F.concat(*map(runs_of, lengths)))).join(whole, "run")
        spans = spans.unionByName(short.select(
            *KEY, "item_id", F.col("at").alias("start"), (F.col("at") + F.col("n")).alias("end")))
    # A text's distinct spans are bounded by its own length.
    found = spans.groupBy(*KEY).agg(F.collect_set(F.col("item_id").cast("string")).alias("item_ids"),
                                    F.array_sort(F.collect_set(F.struct("start", "end"))).alias("_spans"))
    covered = F.aggregate("_spans", F.struct(F.lit(0).alias("n"), F.lit(0).alias("to")), lambda done, s: F.struct(
        (done["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(s["start"], done["to"]))).alias("n"),
        F.greatest(done["to"], s["end"]).alias("to")), lambda done: done["n"].cast("long"))
    found = cut_lineage(found.select(*KEY, F.array_sort("item_ids").alias("item_ids"), covered.alias("n_hit")))

    return (sizes.join(found, KEY, "left").withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "_rows")))
            .select(*KEY, "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.size(F.coalesce("item_ids", F.array().cast("array<string>"))).cast("long").alias("n_items"),
                    F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
                    (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents of which no word lies in a benchmark window, repeated rows kept."""
    hit = find_contamination(docs, benchmark).filter("contaminated").select(*KEY).distinct()
    rows = with_key(set_aside(docs, "doc_id", "text"), "doc_id", "text").join(hit, KEY, "left_anti")
    return restored(rows, docs.columns, "doc_id", "text")
