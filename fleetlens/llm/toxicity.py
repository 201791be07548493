"""Toxicity by a support vector machine on a subsequence string kernel.

Two words are alike when they share subsequences of three letters, which count
less the more letters lie between them, so an insult with letters inserted or
left out stays near the original. Nyström landmarks give the kernel finite
features for a linear machine. Its solution over the landmarks is a weight for
every triple of letters, so a word's score is one sum over its triples, and a
text is as toxic as its worst word.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.labelled import held_out, training_sample
from fleetlens.llm.rows import restored, set_aside

#: Steps from the first to the second and from there to the third letter, and their weight.
GAPS = ((1, 1, 1.0), (1, 2, 0.5), (2, 1, 0.5), (2, 2, 0.25))
LANDMARKS = 512
BATCH_CHARS = 1_000_000
LEAST_MARGIN = -3.0
#: A word is taken for a bad one if at least three toxic texts and this share of them hold it,
#: and innocent texts so many times less often.
TELLING_SHARE, TELLING_RATIO = 0.01, 20
ROUNDS = 6
#: How much losing an innocent text weighs against missing a toxic one.
INNOCENT_WEIGHT = 4


def _letter_table() -> np.ndarray:
    """Letter numbers by code point: a-z, also with accents or capital, are 1 to 26;
    figures and signs that stand for letters count as those; 0 is no letter."""
    table = np.zeros(0x250, np.uint8)
    for c in range(len(table)):
        base = unicodedata.normalize("NFKD", chr(c))[0].lower()
        if "a" <= base <= "z":
            table[c] = ord(base) - 96
        elif chr(c).isalpha():
            table[c] = 27
    for sign, letter in zip("013457@$", "oieastas"):
        table[ord(sign)] = ord(letter) - 96
    return table


_LETTERS = _letter_table()
_SPACES = np.array([chr(c).isspace() for c in range(0x250)])


@dataclass
class Words:
    """The letters of some texts, word by word: ``letter``, its word in ``word``, each
    word's ``first`` letter and the text it is ``of``."""

    letter: np.ndarray
    word: np.ndarray
    first: np.ndarray
    of: np.ndarray


def split_words(texts: list[str]) -> Words:
    """Letters between white space form a word, whatever signs stand among them; single
    letters in a row are one spelled-out word."""
    codes = np.frombuffer("\n".join(texts).encode("utf-32-le", "surrogatepass"), "<u4")
    near = codes < len(_LETTERS)
    low = np.where(near, codes, 0)
    space = _SPACES[low] & near
    letter = np.where(near, _LETTERS[low], 28 + codes % 4).astype(np.uint8)
    begins = ~space & np.concatenate([[True], space[:-1]])
    token = np.cumsum(begins) - 1
    length = np.bincount(token[~space], minlength=1) if (~space).any() else np.zeros(1, np.int64)
    single = length == 1
    starts = np.flatnonzero(begins)
    text = np.repeat(np.arange(len(texts)), [len(t) + 1 for t in texts])[:len(codes)]
    spelled = np.zeros(len(length), bool)
    spelled[1:] = single[1:] & single[:-1] & (np.diff(starts) == 2) & (text[starts[1:]] == text[starts[:-1]]) \
        if len(starts) > 1 else False
    word = np.cumsum(~spelled)
    kept = np.flatnonzero((letter > 0) & ~space)
    letter, word = letter[kept], word[token[kept]]
    first = np.flatnonzero(np.diff(word, prepend=-1))
    return Words(letter, np.repeat(np.arange(len(first)), np.diff(first, append=len(word))), first, text[kept[first]])


def split_many(texts: list[str]) -> Words:
    """The words of many texts, taken in parts so that only the letters are held for all."""
    parts, part, size, before = [], [], 0, 0
    for i, text in enumerate(texts):
        part.append(text)
        size += len(text)
        if size >= BATCH_CHARS or i == len(texts) - 1:
            w = split_words(part)
            parts.append((w.letter, np.diff(w.first, append=len(w.letter)).astype(np.int32), (w.of + before).astype(np.int32)))
            before, part, size = i + 1, [], 0
    letter, length, of = (np.concatenate(x) for x in zip(*parts)) if parts else (np.zeros(0, np.int32),) * 3
    return Words(letter, np.repeat(np.arange(len(length), dtype=np.int32), length), np.cumsum(length) - length, of)


def triples(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """By gap: the places where a triple within a word starts, its number and weight."""
    c = words.letter.astype(np.int32)
    for one, two, weight in GAPS:
        n = max(0, len(c) - one - two)
        at = np.flatnonzero(words.word[:n] == words.word[one + two:][:n])
        yield at, c[at] << 10 | c[at + one] << 5 | c[at + one + two], weight


@dataclass
class ToxicityModel:
    weights: np.ndarray
    bias: float
    slope: float
    middle: float

    def margins(self, words: Words) -> np.ndarray:
        """The machine's output for each word."""
        total, norm = np.zeros(len(words.letter), np.float32), np.zeros(len(words.letter), np.float32)
        for at, number, weight in triples(words):
            total[at] += weight * self.weights[number]
            norm[at] += weight * weight
        if not len(total):
            return total
        norm = np.add.reduceat(norm, words.first)
        return np.add.reduceat(total, words.first) / np.sqrt(np.maximum(norm, 1)) + self.bias

    def scores(self, texts: list[str]) -> np.ndarray:
        """Probabilities that texts are toxic. Long lists are taken in parts."""
        out, part, size = [], [], 0
        for i, text in enumerate(texts):
            part.append(text)
            size += len(text)
            if size >= BATCH_CHARS or i == len(texts) - 1:
                words = split_words(part)
                worst = np.full(len(part), LEAST_MARGIN)
                np.maximum.at(worst, words.of, self.margins(words))
                out.append(1 / (1 + np.exp(-self.slope * (worst - self.middle))))
                part, size = [], 0
        return np.concatenate(out) if out else np.zeros(0)


def _in_parts(words: Words) -> Iterator[Words]:
    """The same words in parts of whole texts, each of about BATCH_CHARS letters."""
    ends = np.flatnonzero(np.diff(words.of, append=-1)) + 1
    done, letters = 0, np.append(words.first, len(words.letter))
    for end in ends:
        if letters[end] - letters[done] >= BATCH_CHARS or end == ends[-1]:
            a, b = letters[done], letters[end]
            yield Words(words.letter[a:b], words.word[a:b] - done, words.first[done:end] - a, words.of[done:end])
            done = end


def _word_numbers(words: Words) -> np.ndarray:
    """A number for each word, the same for the same letters."""
    size = np.diff(words.first, append=len(words.letter))
    place = (np.arange(len(words.letter)) - np.repeat(words.first, size)).astype(np.uint64)
    mixed = (words.letter.astype(np.uint64) + np.uint64(1)) * (np.uint64(0x9E3779B97F4A7C15) * (2 * place + np.uint64(1)))
    mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    return np.unique(np.add.reduceat(mixed ^ mixed >> np.uint64(32), words.first), return_inverse=True)[1]


def _telling(words: Words, toxic: np.ndarray) -> np.ndarray:
    """For each word the log of how much more often toxic texts hold it than innocent ones;
    words of few toxic texts tell nothing."""
    number = _word_numbers(words)
    pairs = np.unique(number.astype(np.int64) << 32 | words.of)
    held = [np.bincount(pairs[toxic[pairs & 0xFFFFFFFF] == k] >> 32, minlength=number.max() + 1) for k in (0, 1)]
    odds = np.log((held[1] + 0.5) / (toxic.sum() + 1)) - np.log((held[0] + 0.5) / ((1 - toxic).sum() + 1))
    return np.where(held[1] >= max(3, TELLING_SHARE * toxic.sum()), odds, -9.0)[number]


def _worst(words: Words, value: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """For each of the given texts the word with the highest value."""
    order = np.lexsort((value, words.of))
    last = np.flatnonzero(np.diff(words.of[order], append=-1))
    found = order[last]
    return found[np.isin(words.of[found], texts)]


def _subset(words: Words, chosen: np.ndarray) -> Words:
    size = np.diff(words.first, append=len(words.letter))[chosen]
    first = np.cumsum(size) - size
    at = np.repeat(words.first[chosen] - first, size) + np.arange(size.sum())
    return Words(words.letter[at], np.repeat(np.arange(len(chosen)), size), first, words.of[chosen])


def _projected(words: Words, columns: np.ndarray, column: np.ndarray) -> np.ndarray:
    """Products of words, as unit vectors over all triples, with ``columns``; ``column``
    says which one belongs to a triple, the last being empty."""
    out, norm = np.zeros((len(words.first), columns.shape[1]), np.float32), np.zeros(len(words.first), np.float32)
    for at, number, weight in triples(words):
        if len(at):
            word = words.word[at]
            first = np.flatnonzero(np.diff(word, prepend=-1))
            out[word[first]] += weight * np.add.reduceat(columns[column[number]], first, axis=0)
            norm[word[first]] += weight * weight * np.diff(first, append=len(word))
    return out / np.sqrt(np.maximum(norm, 1))[:, None]


def _fit_machine(words: Words, bad: np.ndarray, good: np.ndarray) -> tuple[np.ndarray, float]:
    """Squared-hinge machine on Nyström features: a weight for each triple, and the bias."""
    rng = np.random.default_rng(0)
    marks = _subset(words, np.concatenate([rng.permutation(bad)[:LANDMARKS // 2], rng.permutation(good)[:LANDMARKS // 2]]))
    used = np.unique(np.concatenate([number for _, number, _ in triples(marks)]))
    column = np.full(1 << 15, len(used))
    column[used] = np.arange(len(used))
    units = np.vstack([np.eye(len(used), dtype=np.float32), np.zeros((1, len(used)), np.float32)])
    marks = np.concatenate([_projected(_subset(marks, np.arange(i, min(i + 64, len(marks.first)))), units, column)
                            for i in range(0, len(marks.first), 64)])
    value, vector = np.linalg.eigh(marks @ marks.T)
    basis = (vector / np.sqrt(np.maximum(value, 1e-2))).T @ marks
    columns = np.vstack([basis.T, np.zeros((1, len(basis)), np.float32)])
    chosen = np.concatenate([bad, good])
    x = np.concatenate([_projected(_subset(words, chosen[i:i + 500]), columns, column) for i in range(0, len(chosen), 500)])
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    y = np.repeat([1.0, -1.0], [len(bad), len(good)])
    cost = np.where(y > 0, len(y) / 2 / len(bad), len(y) / 2 / len(good))
    w = np.zeros(x.shape[1])
    for _ in range(20):
        on = y * (x @ w) < 1
        a = x[on] * cost[on, None]
        w = np.linalg.solve(a.T @ x[on] + 0.03 * np.eye(len(w)), a.T @ y[on])
    weights = np.zeros(1 << 15, np.float32)
    weights[used] = w[:-1] @ basis
    return weights, float(w[-1])


def train_toxicity(sample: pd.DataFrame) -> ToxicityModel:
    """Learn from (text, label). Which words make a text toxic isn't marked: they are taken
    to be those that innocent texts hardly hold or, where there are none, the most telling
    of each toxic text. Innocent texts give their worst words as counterparts, again after
    each round. Without texts of both kinds every text scores 0."""
    toxic = sample["label"].to_numpy(np.int64)
    words = split_many(list(sample["text"]))
    if not 0 < toxic[np.unique(words.of)].sum() < len(np.unique(words.of)):
        return ToxicityModel(np.zeros(1 << 15, np.float32), 0.0, 1.0, 1e3)
    value = _telling(words, toxic)
    rng = np.random.default_rng(1)
    bad = rng.permutation(np.flatnonzero((value >= np.log(TELLING_RATIO)) & (toxic[words.of] == 1)))[:4000]
    if not len(bad):
        bad = _worst(words, value, np.flatnonzero(toxic))
    good = rng.permutation(np.flatnonzero(toxic[words.of] == 0))[:2000]
    for _ in range(ROUNDS):
        good = np.unique(np.concatenate([good, _worst(words, value, np.flatnonzero(1 - toxic))]))
        weights, bias = _fit_machine(words, bad, good)
        model = ToxicityModel(weights, bias, 1.0, 0.0)
        value = np.concatenate([model.margins(part) for part in _in_parts(words)])
    worst = _worst(words, value, np.arange(len(toxic)))
    margin, is_bad = value[worst], toxic[words.of[worst]]
    cuts = np.unique(margin)
    # How many texts of each kind lie below each cut.
    below = [np.searchsorted(np.sort(margin[is_bad == k]), cuts) / max(1, (is_bad == k).sum()) for k in (0, 1)]
    at = int(np.argmax(INNOCENT_WEIGHT * below[0] - below[1]))
    return ToxicityModel(weights, bias, 4.0, float(cuts[at] / 3 + cuts[max(0, at - 1)] * 2 / 3))


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add toxic_score (0 to 1) to documents, by a model trained on a bounded sample of
    the labelled ones that aren't held out. Whole texts are scored; null and empty
    texts score like texts without a bad word."""
    model = train_toxicity(training_sample(docs, labels, "toxic"))
    score = F.pandas_udf(lambda texts: pd.Series(model.scores([t or "" for t in texts])), "double")
    return docs.withColumn("toxic_score", score("text"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score below one half, with all their columns."""
    scored = score_toxicity(set_aside(docs, "doc_id", "text"), labels)
    return restored(scored.filter("toxic_score < 0.5"), docs.columns, "doc_id", "text")


def toxicity_by_document(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from a score of 0.5) of every document."""
    return score_toxicity(docs.select("doc_id", "text"), labels).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxic_score").alias("score"),
        (F.col("toxic_score") >= 0.5).cast("int").alias("predicted"))
