"""Aligning the tokens of two tokenizers.

Each text is encoded by a byte-level BPE tokenizer (A) and a sentencepiece model
(B). Both cover the same bytes, so their tokens can be matched by where they end.
All documents of a batch are merged in lockstep: one vector of pointers into A's
tokens and one into B's move on together, the pointer whose token ends first in
each document, or both where the tokens end at the same byte. Such a place is a
link between the two tokens and cuts the text into groups. Documents that are
done leave the vectors.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetlens.session import cut_lineage

#: Texts are aligned in batches of about so many bytes.
BATCH_BYTES = 500_000
#: A document with more tokens than this takes several places in the pointer vectors.
LANE_TOKENS = 512
CACHED_WORDS = 150_000
WORD_ROW = 1000
#: A link is stored as A's id times this plus B's id.
B_IDS = 1 << 20

#: No token of either kind reaches from a character over to a following space or line feed.
_GAP = r"([^\s\x0B\x1C-\x1F\x{85}\pZ])([ \n])"
_BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")
_pairs: dict[int, TokenizerPair] = {}


def byte_letters() -> dict[str, int]:
    """The letters that byte-level vocabularies write for each byte: printable ones stand
    for themselves, the others for the letters from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class TokenizerPair:
    """Both tokenizers, with the words that they have seen. ``definition`` is the JSON of a
    byte-level BPE tokenizer, ``model`` a sentencepiece model with byte pieces."""

    def __init__(self, definition: str, model: bytes):
        self.a = Tokenizer.from_str(definition)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        letters = byte_letters()
        vocabulary = self.a.get_vocab()
        self.bytes_a = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.bytes_a[i] = bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode()
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if any("▁" in p.lstrip("▁") or "\n" in p for p in pieces):
            raise ValueError("the sentencepiece model has pieces that reach over the end of a word")
        self.bytes_b = [bytes([int(_BYTE_PIECE.fullmatch(p)[1], 16)]) if self.b.is_byte(i)
                        else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.space = self.b.piece_to_id("▁")
        self.size_a, self.size_b = (np.array([len(t) for t in x], np.int64) for x in (self.bytes_a, self.bytes_b))
        self._forget()
        ids_a, ids_b = range(len(self.bytes_a)), range(len(pieces))
        # What stands for each token in the text of groups: its id and what separates it from the next one.
        self.written = pa.array([f"{i}{end}" for ids, ends in ((ids_a, ",|"), (ids_b, ",;")) for end in ends for i in ids])

    def _encode(self, text: str) -> tuple[list[int], list[int]]:
        """Both tokenizers' ids of a text that begins with a space or a line feed."""
        [a] = self.a.encode_batch_fast([text], add_special_tokens=False)
        if text == " ":
            return a.ids, [self.space]
        # The model puts a space in front; before a line feed it stays a token of its own.
        return a.ids, self.b.encode(text[1:]) if text[0] == " " else self.b.encode(text)[1:]

    def _forget(self) -> None:
        """Of each word its number; by number whether the tokens spell it; and for A and B the
        ids of all words in a row and where each word's begin."""
        self.number = {"": 0}
        self.spelt = np.ones(1, bool)
        self.ids = [np.zeros(0, np.int32)] * 2
        self.starts = [np.zeros(2, np.int64)] * 2

    def _remember(self, words: list[str], spelt: bool, ids: tuple[list[int], list[int]]) -> None:
        self.number.update(zip(words, range(len(self.number), len(self.number) + len(words))))
        self.spelt = np.append(self.spelt, np.full(len(words), spelt))
        ends = np.cumsum([len(w.encode()) for w in words])
        for side, size in enumerate((self.size_a, self.size_b)):
            new = np.array(ids[side], np.int32)
            stops = np.searchsorted(np.cumsum(size[new]), ends, side="right") if spelt else np.zeros(len(words), np.int64)
            self.starts[side] = np.append(self.starts[side], len(self.ids[side]) + stops)
            self.ids[side] = np.append(self.ids[side], new)

    def _learn(self, words: list[str]) -> None:
        """Encode new words, a thousand at a time in a row where that makes no difference."""
        # The model reads U+2581 as a space, so its tokens hold other bytes than the text.
        other = [w for w in words if "▁" in w]
        if other:
            self._remember(other, False, ([], []))
        words = [w for w in words if "▁" not in w]
        joined = [w for w in words if not w[-1].isspace()]
        rows = [[w] for w in words if w[-1].isspace()] + [joined[i:i + WORD_ROW] for i in range(0, len(joined), WORD_ROW)]
        while rows:
            row = rows.pop()
            a, b = self._encode("".join(row))
            same = b"".join([self.bytes_a[i] for i in a]) == "".join(row).encode() == b"".join([self.bytes_b[i] for i in b])
            if same or len(row) == 1:
                self._remember(row, same, (a, b) if same else ([], []))
            else:
                rows += [[w] for w in row]

    def words(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """The texts cut into words: how many each text has, and the words' numbers in turn. A
        null or empty text has one empty word."""
        if len(self.number) > CACHED_WORDS:
            self._forget()
        texts = pc.fill_null(texts, "")
        mark = next(c for c in map(chr, range(0xE000, 0xF900)) if not pc.any(pc.match_substring(texts, c)).as_py())
        spaced = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, ""))
        cut = pc.split_pattern(pc.replace_substring_regex(spaced, _GAP, rf"\1{mark}\2"), mark)
        coded = cut.flatten().dictionary_encode()
        different = coded.dictionary.to_pylist()
        self._learn([w for w in different if w not in self.number])
        numbers = np.fromiter(map(self.number.__getitem__, different), np.int64, len(different))
        return pc.list_value_length(cut).to_numpy(), numbers[coded.indices.to_numpy()]

    def tokens(self, side: int, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A's (0) or B's (1) ids of the words in turn, and how many each word has."""
        start = self.starts[side][words]
        count = self.starts[side][words + 1] - start
        places = np.arange(count.sum()) + np.repeat(start - np.cumsum(count) + count, count)
        return self.ids[side][places], count


def merge_in_lockstep(ends_a: np.ndarray, ends_b: np.ndarray, first_a: np.ndarray, first_b: np.ndarray,
                      stop_a: np.ndarray) -> np.ndarray:
    """For each token of A the token of B that ends at the same byte, or -1. ``ends`` are
    the bytes where tokens end; ``first`` and ``stop`` bound each document's tokens."""
    linked = np.full(len(ends_a), -1, np.int64)
    going = first_a < stop_a
    a, b, stop = first_a[going], first_b[going], stop_a[going]
    while len(a):
        end_a, end_b = ends_a[a], ends_b[b]
        met = end_a == end_b
        linked[a[met]] = b[met]
        a, b = a + (end_a <= end_b), b + (end_b <= end_a)
        going = a < stop
        if not going.all():
            a, b, stop = a[going], b[going], stop[going]
    return linked


def align(pair: TokenizerPair, texts: pa.StringArray, checksums: bool = False) -> pa.RecordBatch:
    """n_a, n_b, n_groups, groups (or their checksums) and links of each text."""
    per_text, words = pair.words(texts)
    text_of = np.repeat(np.arange(len(texts)), per_text)
    # A text with a word that the tokens don't spell has no tokens.
    spelt = np.ones(len(texts), bool)
    spelt[text_of[~pair.spelt[words]]] = False
    kept = spelt[text_of]
    words, text_of = words[kept], text_of[kept]
    (ids_a, count_a), (ids_b, count_b) = pair.tokens(0, words), pair.tokens(1, words)
    n_a, n_b = (np.bincount(text_of, c, len(texts)).astype(np.int64) for c in (count_a, count_b))

    # A lane is a document, or a part of a long one that begins with a word.
    before_a, before_b = np.cumsum(count_a) - count_a, np.cumsum(count_b) - count_b
    in_text = before_a - (np.cumsum(n_a) - n_a)[text_of]
    lane = np.stack([text_of, in_text // LANE_TOKENS])
    begins = np.flatnonzero(np.append(True, (lane[:, 1:] != lane[:, :-1]).any(axis=0))[:len(words)])
    first_a, first_b = before_a[begins], before_b[begins]
    linked = merge_in_lockstep(np.cumsum(pair.size_a[ids_a]), np.cumsum(pair.size_b[ids_b]), first_a, first_b,
                               np.append(first_a, len(ids_a))[1:])

    cut_a = np.flatnonzero(linked >= 0)
    cut_b = linked[cut_a]
    ends_group_b = np.zeros(len(ids_b), bool)
    ends_group_b[cut_b] = True
    group_a = np.cumsum(linked >= 0) - (linked >= 0)
    group_b = np.cumsum(ends_group_b) - ends_group_b
    # A group writes its A tokens, then its B tokens.
    codes = np.empty(len(ids_a) + len(ids_b), np.int64)
    codes[np.arange(len(ids_a)) + np.append(0, cut_b + 1)[group_a]] = ids_a + len(pair.bytes_a) * (linked >= 0)
    codes[np.arange(len(ids_b)) + np.append(cut_a + 1, 0)[group_b]] = (
        ids_b + 2 * len(pair.bytes_a) + len(pair.bytes_b) * ends_group_b)
    size = pc.binary_length(pair.written).to_numpy()[codes]
    last = np.cumsum(n_a + n_b)
    ends = np.append(0, np.cumsum(size))[np.append(0, last)]
    groups = pa.StringArray.from_buffers(len(texts), pa.py_buffer(ends.astype(np.int32)),
                                         pair.written.take(pa.array(codes)).buffers()[2])
    groups = pc.ascii_rtrim(groups, characters=";")
    if checksums:
        groups = pa.array([g.as_py() and hashlib.sha256(g.as_buffer()).hexdigest() for g in groups])

    n_links = np.bincount(np.repeat(np.arange(len(texts)), n_a)[cut_a], minlength=len(texts))
    links = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(n_links)), pa.int32()),
                                     pa.array(ids_a[cut_a].astype(np.int64) * B_IDS + ids_b[cut_b]))
    return pa.RecordBatch.from_arrays([pa.array(n_a), pa.array(n_b), pa.array(n_links), groups, links],
                                      ["n_a", "n_b", "n_groups", "groups", "links"])


def _by_bytes(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about BATCH_BYTES of one text column; a longer text
    gets its own."""
    for batch in batches:
        part = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy().astype(np.int64)) // BATCH_BYTES
        starts = np.flatnonzero(np.append(True, part[1:] != part[:-1])[:batch.num_rows]).tolist()
        for a, b in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(a, b - a)


def align_tokens(docs: DataFrame, definition: str, model: bytes, checksums: bool = False) -> DataFrame:
    """Both tokenizers' view of each row of (doc_id, text): n_a and n_b, the numbers of
    tokens; groups, the shortest runs of tokens that cover the same bytes, as text
    (``a1,a2|b1;a3|b2,b3``); n_groups; and links, the pairs of tokens that end together,
    each as A's id times ``B_IDS`` plus B's id. With ``checksums`` groups holds the SHA-256 of
    that text instead, or '' without tokens, so the long texts stay within the tasks.

    ``definition`` and ``model`` are the contents of the tokenizers' files. Texts are
    encoded with a space in front. Texts that are null or empty, or whose bytes the
    tokens don't spell, have no tokens. Repeated rows stay; no rows give none."""
    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark's tasks use the cores already; more threads would only take memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        key = hash((definition, model))
        if key not in _pairs:
            _pairs[key] = TokenizerPair(definition, model)
        for batch in _by_bytes(batches, 1):
            found = align(_pairs[key], batch.column(1), checksums)
            yield pa.RecordBatch.from_arrays([batch.column(0), *found.columns], ["doc_id", *found.schema.names])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        aligned, "doc_id long, n_a long, n_b long, n_groups long, groups string, links array<long>")


def count_links(aligned: DataFrame) -> DataFrame:
    """How often each pair of ids is linked in all documents: link and count."""
    return aligned.select(F.explode("links").alias("link")).groupBy("link").count()


def rate_links(aligned: DataFrame) -> DataFrame:
    """Add to aligned documents how well their links agree with all documents: n_links;
    n_best, the links to the A id that their B id is linked with most often, ties
    included; and count_sum, the sum of how often each link's pair of ids is linked.
    The documents are read twice, so hand over a written table.

    Of two tokens that end together one ends with the whole other, so the vocabularies
    alone bound the table of counts: a token has no more partners shorter than itself
    than it has bytes. For vocabularies of 50,000 and 32,000 it holds less than a million
    rows, which are sent to all tasks."""
    counts = count_links(aligned).toArrow().sort_by("link")
    links = counts["link"].to_numpy()
    times = np.append(counts["count"].to_numpy(), 0)
    most = np.zeros(B_IDS, np.int64)
    np.maximum.at(most, links % B_IDS, times[:-1])
    best = np.append(times[:-1] == most[links % B_IDS], False)
    kept = [c for c in aligned.columns if c != "links"]

    def rated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(batch.schema.get_field_index("links"))
            size = pc.list_value_length(lists).to_numpy()
            found = np.searchsorted(links, lists.flatten().to_numpy())
            text_of = np.repeat(np.arange(len(size)), size)
            sums = np.zeros((2, len(size)), np.int64)
            np.add.at(sums[0], text_of, best[found])
            np.add.at(sums[1], text_of, times[found])
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in kept], pa.array(size, pa.int64()), *map(pa.array, sums)],
                                             [*kept, "n_links", "n_best", "count_sum"])

    schema = aligned.select(*kept).schema
    for name in ("n_links", "n_best", "count_sum"):
        schema = schema.add(name, "long")
    return aligned.mapInArrow(rated, schema)


def alignment_report(docs: DataFrame, definition: str, model: bytes) -> DataFrame:
    """Per document the numbers of tokens, groups and links, how well the links agree with
    those of all documents, and groups_sha256, a checksum of the groups; '' without
    tokens."""
    written = cut_lineage(align_tokens(docs, definition, model, checksums=True).withColumnRenamed("groups", "groups_sha256"))
    return rate_links(written).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
