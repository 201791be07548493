"""Token alignment, close vectors and vector codes against plain versions, on rows made up for the tests."""

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from conftest import data_root
from fleetlens.llm import jobs
from fleetlens.llm.dimension_scan import nearest_vectors
from fleetlens.llm.rows import read
from fleetlens.llm.token_alignment import TokenizerPair, align, alignment_report, byte_letters, merge_in_lockstep
from fleetlens.llm.token_files import Encoder
from fleetlens.llm.vector_codes import reassign, vector_codes

FOLDER = os.environ.get("TOKENIZER_DIR")
needs_tokenizers = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR isn't set")


def _files():
    with open(os.path.join(FOLDER, jobs.PIECE_MODEL_FILE), "rb") as file:
        return jobs.tokenizer_definition(), file.read()


def _plain_alignment(texts):
    """Groups and links of each text, from the libraries' own ids of whole texts."""
    definition, model = _files()
    a, b = Tokenizer.from_str(definition), sentencepiece.SentencePieceProcessor(model_proto=model)
    a.encode_special_tokens = True
    letters = byte_letters()
    spell_a = lambda i: bytes(letters.get(c, 0) for c in a.id_to_token(i))
    spell_b = lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
    out = []
    for text in texts:
        ids = [a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)] if text else [[], []]
        parts = [[spell(i) for i in side] for spell, side in zip((spell_a, spell_b), ids)]
        if not text or any(b"".join(p) != (" " + text).encode() for p in parts):
            out.append((0, 0, "", []))
            continue
        ends = [dict(zip(np.cumsum([len(x) for x in p]).tolist(), range(len(p)))) for p in parts]
        groups, links, last = [], [], (0, 0)
        for end in sorted(set(ends[0]) & set(ends[1])):
            at = (ends[0][end], ends[1][end])
            groups.append("|".join(",".join(map(str, side[i:j + 1])) for side, i, j in zip(ids, last, at)))
            links.append((ids[0][at[0]], ids[1][at[1]]))
            last = (at[0] + 1, at[1] + 1)
        out.append((len(ids[0]), len(ids[1]), ";".join(groups), links))
    return out


def _odd_texts(n):
    rng = random.Random(5)
    signs = [*"abcDE .,\n\t\r'’éж中😀▁", "　", " ", "\xa0", "\x00", "\x1c", " <|endoftext|>", "<s>", "<0x0A>", "  ", "\n\n", "n't", " the", "12"]
    return ["".join(rng.choice(signs) for _ in range(rng.randint(0, 20))) for _ in range(n)]


@needs_tokenizers
def test_alignment_equals_the_plain_version():
    texts = [*_odd_texts(5000), None, "", " ", "\n", "word " * 4000, "a" * 5000]
    found = align(TokenizerPair(*_files()), pa.array(texts)).to_pylist()
    assert [(f["n_a"], f["n_b"], f["groups"]) for f in found] == [w[:3] for w in _plain_alignment(texts)]


@needs_tokenizers
def test_links_are_rated_over_all_documents(spark):
    texts = [*_odd_texts(300), None, "", "same text", "same text"]
    rows = spark.createDataFrame([(i, t, "kept out") for i, t in enumerate(texts)], "doc_id long, text string, links string")
    got = {r.doc_id: tuple(r)[1:] for r in alignment_report(rows.repartition(7), *_files()).collect()}
    plain = _plain_alignment(texts)
    times, most = {}, {}
    for *_, links in plain:
        for link in links:
            times[link] = times.get(link, 0) + 1
    for (_, b), n in times.items():
        most[b] = max(most.get(b, 0), n)
    for i, (n_a, n_b, groups, links) in enumerate(plain):
        assert got[i] == (n_a, n_b, len(links), len(links), sum(times[x] == most[x[1]] for x in links),
                          sum(times[x] for x in links), groups and hashlib.sha256(groups.encode()).hexdigest())
    assert alignment_report(rows.limit(0), *_files()).count() == 0


def test_pointers_meet_where_tokens_end_together():
    # Two documents: "ab|c|de" with "a|bc|de", and one token each.
    linked = merge_in_lockstep(np.array([2, 3, 5, 9]), np.array([1, 3, 5, 9]), np.array([0, 3]), np.array([0, 3]), np.array([3, 4]))
    assert linked.tolist() == [-1, 1, 2, 3]


@needs_tokenizers
def test_words_encoded_apart_give_the_tokenizers_ids():
    white = [" ", "\n", "\t", "\r", "\x0b", "\x0c", "\x1c", "\x85", "\xa0", " ", " ", "　"]
    rng = random.Random(2)
    other = [*"abé.,'1中😀", "<|endoftext|>", "'s", "\x00"]
    texts = ["".join(rng.choice(white if rng.random() < 0.5 else other) for _ in range(rng.randint(0, 12))) for _ in range(20000)]
    encoder = Encoder(jobs.tokenizer_definition())
    want = [x.ids for x in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [g.tolist() for g in encoder.encode(pa.array(texts))] == want


@needs_tokenizers
def test_words_of_letters_are_not_searched_for_places_to_part_them():
    class Unused:
        def encode_batch_fast(self, texts, add_special_tokens):
            assert not texts
            return []

    rng = random.Random(3)
    # Made-up words: Latin letters of every lead byte, some with a stop.
    letters = "aeinorstABE" + "".join(map(chr, range(0xC0, 0x250, 7))).replace("\xd7", "").replace("\xf7", "")
    texts = ["".join(" " + "".join(rng.choices(letters, k=rng.randint(1, 9))) + rng.choice(["", "", "s.", "n,"])
                     for _ in range(300)) for _ in range(100)]
    encoder = Encoder(jobs.tokenizer_definition())
    want = [x.ids for x in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
    encoder.tokenizer = Unused()
    assert [g.tolist() for g in encoder.encode(pa.array(texts))] == want


def _exact_neighbours(rows, every, top):
    kept = {(i, tuple(v)) for i, v in rows if i is not None and v and all(x is not None and np.isfinite(x) for x in v) and any(v)}
    out = {}
    for q, v in sorted(kept):
        if q % every == 0:
            a = np.array(v)
            scores = sorted((-round(float(a @ np.array(w)) / float(np.sqrt((a @ a) * (np.array(w) @ np.array(w)))), 12), i) for i, w in kept if i != q)
            out[q] = scores[:top]
    return out


def test_close_vectors_of_odd_rows(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.standard_normal(8).round(3).tolist()) for i in range(300)]
    rows += [(i, rows[50][1]) for i in range(300, 700)]  # copies, queries among them
    rows += [(701, None), (702, []), (750, [0.0] * 8), (704, [1.0, None] * 4), (705, [float("nan")] * 8), (800, [float("inf")] * 8), (None, [1.0] * 8)]
    table = spark.createDataFrame(rows + rows[:20], "vec_id long, embedding array<double>").selectExpr("*", "'x' AS key", "1 AS vector")
    got = {}
    for r in nearest_vectors(table).collect():
        got.setdefault(r.query_id, []).append((r["rank"], -round(r.score, 12), r.vec_id))
    want = _exact_neighbours(rows, 50, 5)
    assert {q: [(s, i) for _, s, i in sorted(found)] for q, found in got.items()} == want
    assert all([n for n, *_ in sorted(found)] == [1, 2, 3, 4, 5] for found in got.values())
    few = spark.createDataFrame([(0, [1.0, 0.0]), (7, [1.0, 1.0]), (8, [3.0])], "vec_id long, embedding array<double>")
    assert [(r.query_id, r["rank"], r.vec_id) for r in nearest_vectors(few).orderBy("rank").collect()] == [(0, 1, 8), (0, 2, 7)]
    assert nearest_vectors(few.limit(0)).count() == 0


def test_close_vectors_find_nine_of_ten(spark):
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((6000, 32)) + 2 * rng.standard_normal((40, 32))[rng.integers(0, 40, 6000)]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    got = {}
    for r in nearest_vectors(table).collect():
        got.setdefault(r.query_id, set()).add(r.vec_id)
    hits = [len(got[q] & {i for i in np.argsort(-(units @ units[q]))[:6].tolist() if i != q}) for q in range(0, 6000, 50)]
    assert sum(hits) >= 0.9 * 5 * len(hits)


def _plain_codes(rows):
    rows = [(i, label, [int(np.floor(1024 * x)) for x in v]) for i, label, v in rows
            if v is not None and all(x is not None and np.isfinite(x) for x in v)]
    rows.sort(key=lambda r: (r[0], r[2]))
    x = np.array([r[2] for r in rows], np.int64).reshape(len(rows), 4, -1)
    books = x[:256].transpose(1, 0, 2).copy()
    def assign():
        far = np.stack([((x[:, p, None] - books[p][None]) ** 2).sum(axis=2) for p in range(4)])
        return far.argmin(axis=2), far.min(axis=2)
    for _ in range(4):
        codes, _ = assign()
        for p in range(4):
            for k in np.unique(codes[p]):
                members = x[codes[p] == k, p]
                books[p, k] = members.sum(axis=0) // len(members)
    codes, far = assign()
    error, by_label = far.sum(axis=0), {}
    for r, e in zip(rows, error.tolist()):
        by_label[r[1]] = by_label.get(r[1], 0) + e
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return sorted((r[0], "".join(f"{c:02x}" for c in codes[:, n]), int(error[n]), by_label[r[1]], digest) for n, r in enumerate(rows))


def test_vector_codes_equal_plain_k_means(spark):
    rng = np.random.default_rng(3)
    # Coarse numbers give ties and equal entries; one row is repeated, one label holds most rows.
    rows = [(i, None if i % 9 == 0 else 1 + (i % 11 == 0), (rng.integers(-4, 5, 8) / 8).tolist()) for i in range(900)]
    rows += [rows[5], (901, 3, None), (902, 3, [None] * 8), (903, 3, [float("nan")] * 8)]
    schema = "vec_id long, label int, embedding array<double>"
    table = spark.createDataFrame(rows, schema).repartition(5).selectExpr("*", "0 AS codes", "'x' AS error")
    assert sorted(tuple(r) for r in vector_codes(table).collect()) == _plain_codes(rows)
    assert sorted(tuple(r) for r in vector_codes(table.filter("vec_id < 3")).collect()) == _plain_codes(rows[:3])
    assert vector_codes(table.limit(0)).count() == 0


def test_balls_change_nothing_about_the_nearest_entry():
    rng = np.random.default_rng(4)
    parts, book = rng.integers(-9, 10, (2000, 3)), rng.integers(-9, 10, (64, 3))
    book[7] = book[3]
    far = ((parts[:, None] - book[None]) ** 2).sum(axis=2)
    entry, distance = reassign(parts, rng.integers(0, 64, 2000), book)
    assert (entry == far.argmin(axis=1)).all() and (distance == far.min(axis=1)).all()


@pytest.mark.parametrize("folder", ["odd"])
def test_vector_codes_of_given_tables(spark, folder):
    tables = os.path.join(data_root(), folder)
    rows = [tuple(r) for r in read(spark, tables, "embeddings", "vec_id", "label", "embedding").collect()]
    assert sorted(tuple(r) for r in jobs.compressed_vectors(spark, tables).collect()) == _plain_codes(rows)
