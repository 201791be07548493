"""Keys, words and payloads that many rows share, on rows made up for the tests."""

import gzip
import os

from pyspark.sql import functions as F

from fleetlens.llm.decontamination import find_contamination
from fleetlens.llm.personal_data import sampled_texts
from fleetlens.llm.rows import join_one
from fleetlens.llm.simhash import group_near_duplicates
from fleetlens.llm.web_archives import convert_archives, read_archives


def test_common_and_rare_keys_find_their_row(spark):
    many = spark.range(6000).select("id", F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id")).alias("k"))
    one = many.filter("k != 7").groupBy("k").agg(F.count("*").alias("n"), F.max("id").alias("last"))
    found = {r.id: (r.k, r["last"]) for r in join_one(many, one, "k", "n").collect()}
    assert found == {i: (-1, 5997) if i % 3 == 0 else (i, i) for i in range(6000) if i != 7}
    assert join_one(many.limit(0), one.limit(0), "k", "n").count() == 0


def test_a_third_of_all_documents_are_copies(spark):
    rows = [(i, "the very same text again" if i % 3 == 0 else f"{i} {i * i} {i * 7} {i * 11} {i * 13}") for i in range(3000)]
    groups = group_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    found = {r.doc_id: r for r in groups.collect()}
    assert len(found) == 3000 and {found[i].component_id for i in range(0, 3000, 3)} == {0}
    bits = {i: int(r.fingerprint, 16) for i, r in found.items() if i % 3}
    linked = {i for i in bits if found[i].component_id != i}
    assert all(any((bits[i] ^ b).bit_count() <= 3 for j, b in bits.items() if j != i) for i in linked)


def test_a_word_repeated_on_both_sides(spark):
    docs = spark.createDataFrame([(1, "na " * 20_000 + "end"), (2, "na " * 9)], "doc_id long, text string")
    items = spark.createDataFrame([("a", "na " * 20_000), ("b", "so " + "na " * 9)], "item_id string, text string")
    found = {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in find_contamination(docs, items).collect()}
    assert found == {1: (20_001, 20_000, ["a"]), 2: (9, 0, [])}


def test_the_sample_of_texts_is_bounded_and_repeats_itself(spark):
    docs = spark.range(5000).select(F.concat(F.lit("call 555"), F.col("id").cast("string")).alias("text"))
    docs = docs.union(spark.createDataFrame([("no figures",), (None,), ("call 5550",)], "text string"))
    texts = sampled_texts(docs, 300)
    assert len(texts) == len(set(texts)) == 300 and texts == sampled_texts(docs.repartition(7), 300)
    assert len(sampled_texts(docs, 10_000)) == 5000 and sampled_texts(docs.limit(0)) == []


def test_archives_of_any_name(spark, scratch):
    os.makedirs(f"{scratch}/arc")
    about = b"filedesc://f 0.0.0.0 20240101000000 text/plain 16\n1 0 made-up\nurl\n\n"
    for name, pages in (("crawl-1.arc.gz", [1, 2]), ("crawl-2.arc", [3])):
        records = [about]
        for page in pages:
            block = b"HTTP/1.1 200 OK\r\nX-Page-Id: %d\r\n\r\nsame" % page
            records.append(b"http://a.example/ 192.0.2.1 20240102030405 text/html %d\n%s\n" % (len(block), block))
        with open(f"{scratch}/arc/{name}", "wb") as file:
            # Zipped record by record, as archives are.
            file.write(b"".join(map(gzip.compress, records) if name.endswith("gz") else records))
    convert_archives(spark, f"{scratch}/arc", f"{scratch}/warc")
    found = sorted((r.page_id, r.record_type, r.refers_to) for r in read_archives(spark, f"{scratch}/warc").collect())
    assert found == [(1, "response", None), (2, "revisit", 1), (3, "revisit", 1)]
