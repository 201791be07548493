"""Token files: documents as token IDs in compressed binary files.

A folder holds ``part-*`` files in the order of doc_id. A file is a row of
records, each followed by a line feed: the record's length as eight bytes, the
number of documents as eight, their ids, a byte each that says whether the id is
null, their numbers of tokens, and one frame of ``range_coder`` with all tokens.
"""

from __future__ import annotations

import re
import struct
import zlib
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from fleetlens.llm import range_coder
from fleetlens.session import cut_lineage

END_ID = 2
RECORD_TOKENS = 1_000_000
CACHED_WORDS = 1_000_000

_WHITE = r"[\s\x0B\x1C-\x1F\x{85}\pZ]"
#: Where cutting around spaces and line feeds could part what the tokenizer keeps together:
#: three white characters in a row, two at the end, and names of special tokens.
_UNSAFE = rf"{_WHITE}{{3}}|{_WHITE}{{2}}\z|<\||\x00"
#: New words without white characters inside are encoded in rows of WORD_ROW, a line each: the tokenizer parts
#: them at line feeds. It never parts Latin letters, nor are these joined to a full stop or comma.
_SINGLE = r"\A ?[^\s\x0B\x1C-\x1F\x{85}\pZ]+\z"
_LETTERS = r"\A ?[A-Za-z\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{24F}]+([A-Za-z][.,])?\z"
WORD_ROW = 100
#: Tokens, in the letters of byte-level vocabularies, that could join a word of _LETTERS to the next line or its stop.
_JOINING = re.compile("[^\u010a]\u010a|\u010a[\u0120A-Za-z\u00c3-\u00c9]|[A-Za-z][.,]")
_encoders: dict[str, Encoder] = {}


class Encoder:
    """A byte-level BPE tokenizer that remembers the words it has seen. Its units never
    span from a character to a following space or line feed, so texts are cut there and
    each part is encoded once."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        # Byte-level vocabularies write a line feed as this letter.
        self.line_feed = self.tokenizer.token_to_id("\u010a")
        # The same tokenizer without the search for places to part a text, which takes most of its time.
        self.unparted = Tokenizer.from_str(definition)
        if not any(map(_JOINING.search, self.tokenizer.get_vocab())):
            self.unparted.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
        self._forget()

    def _forget(self) -> None:
        """Start anew: the words' numbers, and by number where a word's IDs start in ``ids`` and how many it has."""
        self.known = {"": 0}
        self.start, self.size, self.ids = np.zeros(1, np.int64), np.zeros(1, np.int64), np.zeros(0, np.uint32)

    def _learn(self, words: pa.StringArray) -> np.ndarray:
        """Encode new words and return their numbers."""
        letters, single = (pc.match_substring_regex(words, form).to_numpy(zero_copy_only=False) for form in (_LETTERS, _SINGLE))
        order = np.lexsort([~letters, ~single])
        listed, a, b = _strings(words.take(pa.array(order))), int(letters.sum()), int(single.sum())
        lines = np.concatenate([self.ids[:0], *_encode(self.unparted, _rows(listed[:a])),
                                *_encode(self.tokenizer, _rows(listed[a:b]))])
        ends, others = lines == self.line_feed, _encode(self.tokenizer, listed[b:])
        size = np.concatenate([np.diff(np.flatnonzero(ends), prepend=-1) - 1, np.array([len(x) for x in others], np.int64)])
        self.start = np.append(self.start, len(self.ids) + np.cumsum(size) - size)
        self.size = np.append(self.size, size)
        self.ids = np.concatenate([self.ids, lines[~ends], *others])
        numbers = np.empty(len(listed), np.int64)
        numbers[order] = np.arange(len(self.known), len(self.known) + len(listed))
        self.known.update(zip(listed, range(len(self.known), len(self.size)), strict=True))
        return numbers

    def encode(self, texts: pa.StringArray) -> list[np.ndarray]:
        """The IDs of each text; a null text has none."""
        if len(self.known) > CACHED_WORDS:
            self._forget()
        texts = pc.fill_null(texts, "")
        unsafe = pc.match_substring_regex(texts, _UNSAFE)
        cut = pc.replace_substring(pc.if_else(unsafe, "", texts), " ", "\0 ")
        cut = pc.split_pattern(pc.replace_substring(cut, "\n", "\0\n\0"), "\0")
        words = cut.flatten().dictionary_encode()
        different = _strings(words.dictionary)
        numbers = np.fromiter(map(self.known.get, different, repeat(-1)), np.int64, len(different))
        new = np.flatnonzero(numbers < 0)
        numbers[new] = self._learn(words.dictionary.take(pa.array(new)))
        # Each word of the texts takes its IDs from where they are remembered.
        numbers = numbers[words.indices.to_numpy()]
        size = self.size[numbers]
        ends = np.cumsum(size)
        found = self.ids[np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.start[numbers] - ends + size, size)]
        last = np.cumsum(pc.list_value_length(cut).to_numpy())
        out = np.split(found, np.append(0, ends)[last[:-1]])
        for at, ids in zip(np.flatnonzero(unsafe), _encode(self.tokenizer, _strings(texts.filter(unsafe)))):
            out[at] = ids
        return out


def _strings(texts: pa.StringArray) -> list[str]:
    return texts.to_numpy(zero_copy_only=False).tolist()


def _rows(words: list[str]) -> list[str]:
    return ["\n".join([*words[i:i + WORD_ROW], ""]) for i in range(0, len(words), WORD_ROW)]


def _encode(tokenizer: Tokenizer, texts: list[str]) -> list[np.ndarray]:
    return [np.array(found.ids, np.uint32) for found in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def _encoder(definition: str) -> Encoder:
    """One encoder for each worker process, so that tasks share what it has seen."""
    if definition not in _encoders:
        _encoders[definition] = Encoder(definition)
    return _encoders[definition]


def pack_record(doc_ids: list[int | None], tokens: list[np.ndarray]) -> bytes:
    body = b"".join([struct.pack("<q", len(doc_ids)), np.array([d or 0 for d in doc_ids], "<i8").tobytes(),
                     bytes(d is None for d in doc_ids), np.array([len(t) for t in tokens], "<i8").tobytes(),
                     range_coder.encode(np.concatenate(tokens))])
    return struct.pack("<q", len(body)) + body


def unpack_records(content: bytes) -> Iterator[tuple[list[int | None], list[np.ndarray]]]:
    """The documents and tokens of each record of a file."""
    at = 0
    while at < len(content):
        size, n = struct.unpack_from("<qq", content, at)
        ids = np.frombuffer(content, "<i8", n, at + 16).tolist()
        null = content[at + 16 + 8 * n:at + 16 + 9 * n]
        sizes = np.frombuffer(content, "<i8", n, at + 16 + 9 * n)
        tokens = range_coder.decode(content[at + 16 + 17 * n:at + 8 + size])
        yield [None if x else i for i, x in zip(ids, null)], np.split(tokens, np.cumsum(sizes)[:-1])
        at += 8 + size + 1


def write_token_files(docs: DataFrame, path: str, definition: str, end_id: int = END_ID) -> None:
    """Write (doc_id, text) to a new folder of token files; ``definition`` is the JSON of
    a byte-level BPE tokenizer. Each document's tokens are followed by ``end_id``.
    Null texts are empty; a null doc_id comes first; repeated ids go by text."""
    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = _encoder(definition), np.array([end_id], np.uint32)
        doc_ids, tokens, size = [], [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                for doc_id, ids in zip(part.column(0).to_pylist(), encoder.encode(part.column(1))):
                    doc_ids.append(doc_id)
                    tokens.append(np.concatenate([ids, end]))
                    size += len(tokens[-1])
                    if size >= RECORD_TOKENS:
                        yield pa.RecordBatch.from_arrays([pa.array([pack_record(doc_ids, tokens)])], ["record"])
                        doc_ids, tokens, size = [], [], 0
        if doc_ids:
            yield pa.RecordBatch.from_arrays([pa.array([pack_record(doc_ids, tokens)])], ["record"])

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    # The text writer puts out a string's bytes as they are.
    (ordered.mapInArrow(records, "record binary").select(F.col("record").cast("string"))
     .write.option("maxRecordsPerFile", 32).text(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """What a folder of token files holds, checked against its checksums: doc_id, start
    (the number of tokens before the document), n_tokens and ids_crc32, the checksum
    of its tokens as little-endian unsigned 32-bit numbers."""
    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                before = 0
                for doc_ids, tokens in unpack_records(content.as_py()):
                    sizes = np.array([len(t) for t in tokens])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name] * len(doc_ids)), pa.array(doc_ids, pa.int64()),
                         pa.array(before + np.cumsum(sizes) - sizes), pa.array(sizes),
                         pa.array([zlib.crc32(t.astype("<u4")) for t in tokens], pa.int64())],
                        ["file", "doc_id", "within", "n_tokens", "ids_crc32"])
                    before += int(sizes.sum())

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    # Part files are named in order: part-<partition>-<job>-c<file of the partition>. Numbers may outgrow their zeros.
    name = F.element_at(F.split("path", "/"), -1)
    name = F.concat_ws("-", *[F.lpad(F.regexp_extract(name, r"^part-(\d+)-.*-c(\d+)", i), 19, "0") for i in (1, 2)])
    found = cut_lineage(files.select(name.alias("file"), "content").mapInArrow(
        documents, "file string, doc_id long, within long, n_tokens long, ids_crc32 long"))
    # One row for each file.
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    starts = found.groupBy("file").agg(F.sum("n_tokens").alias("_size")).select(
        "file", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"))
    return found.join(starts, "file").select("doc_id", (F.col("_before") + F.col("within")).alias("start"),
                                             "n_tokens", "ids_crc32")
