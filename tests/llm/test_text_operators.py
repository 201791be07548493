"""Text operators against brute-force versions and round trips. All rows are made up for the tests."""

import base64
import hashlib
import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlens.llm import personal_data, range_coder, simhash
from fleetlens.llm.decontamination import drop_contaminated, find_contamination
from fleetlens.llm.metric_search import MTree, search_similar
from fleetlens.llm.mixing import mix_documents, mixed_sizes
from fleetlens.llm.perspectives import rotate_perspectives
from fleetlens.llm.quality import quality_by_document
from fleetlens.llm.token_files import read_token_files, write_token_files
from fleetlens.llm.toxicity import split_words, toxicity_by_document
from fleetlens.llm.web_archives import convert_archives, read_arc, read_archives

SCHEMA = "doc_id long, text string, source string, _key string"


def words(n, seed):
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("aeioubdfg"), 4)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, words(20 + 37 * (i % 7), i), f"s{i % 4 if i % 3 else 0}", "x") for i in range(60)]
    rows += [(100, rows[3][1], "s1", "x"), (101, rows[3][1] + " more", "s1", "x"), (102, words(5000, 9), None, None)]
    rows += [(None, None, None, None), (103, "", "s1", "x"), (104, " \t ", "s2", "x"), (5, *rows[5][1:]), (5, *rows[5][1:])]
    return spark.createDataFrame(rows, SCHEMA)


def test_mix_meets_targets_and_repeats_itself(spark, docs):
    rows = mixed_sizes(docs).toPandas()
    assert len(rows) == docs.count() and (rows["taken"] <= 3 * rows["size"]).all()
    totals = rows.groupby("source", dropna=False).agg(n=("size", "sum"), own=("source_size", "first"),
                                                      target=("target", "first"), taken=("taken", "sum"))
    assert (totals["n"] == totals["own"]).all() and ((totals["taken"] - totals["target"]).abs() <= 1).all()
    assert totals["target"].sum() == pytest.approx(rows["size"].sum())
    key = ["doc_id", "size", "taken"]
    again = mixed_sizes(docs).toPandas()
    assert (rows[key].fillna(-1).sort_values(key).to_numpy() == again[key].fillna(-1).sort_values(key).to_numpy()).all()
    assert sum(len(r.text.split()) for r in mix_documents(docs).collect()) == rows["taken"].sum()
    assert mixed_sizes(docs.limit(0)).count() == 0


def test_contamination_equals_brute_force(spark, docs):
    long = docs.filter("doc_id = 102").first().text.split()
    items = [(1, " ".join(long[100:130]).upper()), (2, "aaa " * 12), (3, " ".join(long[7:10])), (4, None), (5, "."),
             (6, " ".join(long[110:119] + ["zzz"])), (1, " ".join(long[100:130]))]
    more = spark.createDataFrame([(200, "aaa, " * 30, None, None), (201, " ".join(long[104:115]), None, None)], SCHEMA)
    all_docs, benchmark = docs.union(more), spark.createDataFrame(items, "item_id long, text string")
    pattern = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = defaultdict(set)
    for item, text in items:
        w = pattern.findall((text or "").lower())
        for k in range(max(0, len(w) - min(10, len(w)) + 1) if w else 0):
            windows[tuple(w[k:k + 10])].add(item)
    want = []
    for r in all_docs.collect():
        w, hit, found = pattern.findall((r.text or "").lower()), set(), set()
        for n in {len(x) for x in windows}:
            for k in range(len(w) - n + 1):
                if tuple(w[k:k + n]) in windows:
                    hit.update(range(k, k + n))
                    found |= windows[tuple(w[k:k + n])]
        want.append((r.doc_id, len(w), len(hit), sorted(map(str, found))))
    got = find_contamination(all_docs, benchmark)
    assert sorted((tuple(r) for r in got.select("doc_id", "n_words", "n_hit", "item_ids").collect()), key=str) == sorted(want, key=str)
    assert drop_contaminated(all_docs, benchmark).count() == sum(not x[2] for x in want)


def test_near_duplicates_equal_brute_force(spark, docs):
    rows = docs.collect()
    prints = [simhash.fingerprint(r.text) for r in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints):
            if np.bitwise_count(np.int64(a) ^ np.int64(b)) <= 3:
                old, new = group[j], group[i]
                group = [new if g == old else g for g in group]
    name = {g: min((r.doc_id for r, h in zip(rows, group) if h == g and r.doc_id is not None), default=None) for g in group}
    want = sorted([(r.doc_id, name[g]) for r, g in zip(rows, group)], key=str)
    assert sorted((tuple(r) for r in simhash.group_near_duplicates(docs).select("doc_id", "component_id").collect()), key=str) == want
    assert simhash.keep_one_of_each(docs).count() == len(set(group))


def test_fingerprints_within_three_bits_share_a_key():
    rng = np.random.default_rng(0)
    a = rng.integers(-2 ** 63, 2 ** 63 - 1, 300)
    b = a.copy().view(np.uint64)
    for i in range(len(b)):
        for bit in rng.choice(64, 3, replace=False):
            b[i] ^= np.uint64(1 << int(bit))
    asked, filed = defaultdict(set), defaultdict(set)
    for i, k, _ in zip(*simhash.bucket_keys(a)):
        asked[i].add(k)
    for i, k, home in zip(*simhash.bucket_keys(b.view(np.int64))):
        if home:
            filed[i].add(k)
    assert all(asked[i] & filed[i] for i in range(len(a)))


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(2)
    rows = [(i, [float(x) for x in rng.normal(size=8)]) for i in range(400)]
    rows += [(500, None), (600, [float("nan")] * 8), (700, [None] * 8), (401, rows[0][1]), (402, rows[0][1])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    whole = {i: np.floor(1024 * np.array(v)).astype(np.int64) for i, v in rows if v and v[0] is not None and v[0] == v[0]}
    want = []
    for q in (i for i in whole if i % 100 == 0):
        best = sorted((-int(v @ whole[q]), i) for i, v in whole.items() if i != q)[:10]
        want += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(best)]
    assert sorted(tuple(r) for r in search_similar(table).collect()) == sorted(want)
    assert MTree(np.arange(300), np.ones((300, 4))).search(0, np.ones(4)) == [(4, i) for i in range(1, 11)]


def test_every_participant_gets_the_assistant_seat(spark):
    turns = spark.createDataFrame([(1, 0, "system", "be kind"), (1, 1, "ann", "hi"), (1, 2, "bob", None), (1, 3, None, "yo"),
                                   (1, 1, "ann", "hi"), (2, 0, "system", "alone"), (None, 0, "ann", "lost")],
                                  "conv_id long, turn long, role string, text string")
    rows = {r.participant: r for r in rotate_perspectives(turns).collect()}
    assert set(rows) == {"ann", "bob", "unknown"} and all(r.n_turns == 4 for r in rows.values())
    ann = rows["ann"]
    assert [ann.text[m.start:m.end] for m in ann["mask"]] == ["hi<|im_end|>"] and "user name=bob" in ann.text


def test_token_files_round_trip(spark, scratch):
    tokenizers = pytest.importorskip("tokenizers")
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder with tokenizers")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    rows = [(3, "a  b,  c.\n\n\n d"), (1, None), (None, "x"), (2, "it's  \t 12 é\0 <|endoftext|> "), (2, " lead"), (2, " lead"), (4, "y\n z ")]
    write_token_files(spark.createDataFrame(rows, "doc_id long, text string"), f"{scratch}/t", definition)
    tokenizer, at, want = tokenizers.Tokenizer.from_str(definition), 0, []
    for i, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        want.append((i, at, len(ids), zlib.crc32(ids)))
        at += len(ids)
    assert sorted((tuple(r) for r in read_token_files(spark, f"{scratch}/t").collect()), key=str) == sorted(want, key=str)


def test_range_coder_round_trips_and_sees_damage():
    for n in (0, 1, 127, 128, 129, 65537, 150_000):
        ids = np.random.default_rng(n).zipf(1.3, n) % 50_000
        frame = range_coder.encode(ids)
        assert (range_coder.decode(frame) == ids).all()
    assert (range_coder.decode(frame, only=1) == ids[65536:131072]).all()
    with pytest.raises(ValueError):
        range_coder.decode(frame[:len(frame) // 2] + bytes(40) + frame[len(frame) // 2 + 40:])


def test_archives_of_both_versions(spark, scratch):
    def record(version, page, html):
        block = f"HTTP/1.1 200 OK\r\nX-Page-Id: {page}\r\nContent-Length: {len(html)}\r\n\r\n".encode() + html
        names = b"%d 0 made-up\nfields\n" % version
        more = b"200 - - 0 f.arc " if version == 2 else b""
        return (b"filedesc://f 0.0.0.0 20240101000000 text/plain %s%d\n%s\nhttp://a.example/b c 192.0.2.1 20240102030405 text/html %s%d\n%s\n"
                % (more, len(names), names, more, len(block), block))

    os.makedirs(f"{scratch}/arc")
    pages = [(1, 7, b"<p>\r\n\r\n</p>"), (2, 3, b"<p>\r\n\r\n</p>"), (2, 4, b""), (1, 5, b""), (1, 6, b"other\n")]
    with open(f"{scratch}/arc/part-1", "wb") as file:
        file.write(b"".join(record(*p) for p in pages))
    convert_archives(spark, f"{scratch}/arc", f"{scratch}/warc")
    digest = lambda html: base64.b32encode(hashlib.sha1(html).digest()).decode()
    first = {7: 3, 5: 4}
    want = [(i, len(h), digest(h), "revisit" if i in first else "response", first.get(i)) for _, i, h in pages]
    assert sorted(map(tuple, read_archives(spark, f"{scratch}/warc").collect())) == sorted(want)
    with pytest.raises(ValueError):
        list(read_arc(record(1, 1, b"cut")[:-3]))


def test_plain_personal_data_equals_the_patterns():
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    rng = np.random.default_rng(0)
    for _ in range(3000):
        text = "".join(rng.choice(["a", "@", ".", "_", "1", "25", "300", " ", "-", "+", "(", "b.c", "4111 1111 1111 1111"], 12))
        want = []
        for kind, pattern in patterns.items():
            for m in re.finditer(pattern, text):
                figures = re.sub("[^0-9]", "", m[0])
                if {"email": True, "ip": kind != "ip" or all(int(x) <= 255 for x in m[0].split(".")),
                        "card": 12 <= len(figures) <= 19 and personal_data.luhn(figures), "phone": 9 <= len(figures) <= 15}[kind]:
                    want.append((*m.span(), kind))
        assert personal_data.plain_spans(text) == sorted(want, key=lambda s: (s[0], personal_data.KINDS.index(s[2])))


def test_the_span_model_parts_neighbours():
    texts = [f"x{i} +1 (20{i % 10}) 555-01{i % 90 + 10} y 192.0.2.{i} z 4111 1111 1111 1111 q" for i in range(60)]
    model = personal_data.train_spans(texts)
    plain, every = personal_data.find_spans(model, "call +1 (201) 555-0123 192.0.2.7 now")
    assert (5, 22, "phone") in every and {s[2] for s in plain} == {"ip"}


def labelled(spark, bad, good, label):
    rng = np.random.default_rng(5)
    rows = [(i, words(40, 1000 + i) + (f" {rng.choice(bad)} " if i % 2 else f" {good} ") + words(10, i), int(i % 2)) for i in range(400)]
    rows += [(9001, None, None), (9002, "", None)]
    table = spark.createDataFrame(rows, f"doc_id long, text string, {label} int")
    return table.select("doc_id", "text"), table.select("doc_id", label)


def test_toxicity_on_held_out_documents(spark):
    docs, labels = labelled(spark, ["nitwit", "blockhead", "dunce"], "kindly", "toxic")
    rows = toxicity_by_document(docs, labels).join(labels, "doc_id").filter("held_out and toxic is not null").collect()
    assert np.mean([r.predicted == r.toxic for r in rows]) > 0.9
    assert toxicity_by_document(docs, labels.limit(0)).filter("predicted = 1").count() == 0


def test_spelled_out_words_are_one():
    w = split_words(["an i d i o t", "s.c.u.m"])
    assert len(w.first) == 3 and list(w.of) == [0, 0, 1]


def test_quality_on_held_out_documents(spark):
    docs, labels = labelled(spark, ["fine"], "### $$$ %%% " * 12, "quality")
    rows = quality_by_document(docs, labels).join(labels, "doc_id").filter("held_out and quality is not null").collect()
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.9
    assert quality_by_document(docs, labels.limit(0)).filter(F.col("score").isNull()).count() == 0
