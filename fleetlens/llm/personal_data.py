"""Personal data: patterns for the plain cases, and a model for what they miss.

The model is a semi-Markov conditional random field. Where figures or address
signs stand together, it scores whole candidate spans, of a bounded number of
groups of figures, by features of the span as a whole, and a dynamic programme
picks the boundaries and kinds that fit best together. It learns from what the
patterns find in a sample of documents, and from the same data written in
other ways.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
MAX_GROUPS = 6
SAMPLE_DOCUMENTS = 3000
MAX_CHARS = 20_000

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_FIGURE = re.compile(r"[0-9]")
_FIGURES = re.compile(r"[0-9]+")
_CLUSTER = re.compile(r"[0-9](?:[ ().-]{0,3}[0-9])+")
_SPELLED = re.compile(r"([A-Za-z0-9._%+-]{1,64}) ?(?:\(at\)|\[at\]) ?[A-Za-z0-9-]+(?: ?(?:\(dot\)|\[dot\]|\.) ?[A-Za-z0-9-]+)+")

Span = tuple[int, int, str]


def luhn(figures: str) -> bool:
    """Whether a number's check digit is right."""
    doubled = (2 * int(c) for c in figures[-2::-2])
    return (sum(map(int, figures[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    end, sign = 0, text.find("@")
    while sign >= 0:
        start = sign
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, sign + 1) if start < sign else None
        if domain:
            end = domain.end()
            yield start, end, "email"
        sign = text.find("@", max(end, sign + 1))


def plain_spans(text: str) -> list[Span]:
    """What the patterns find, by start and then kind: (start, end, kind)."""
    found = list(_emails(text))
    if _FIGURE.search(text):
        found += [(*m.span(), "ip") for m in _IP.finditer(text)
                  if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
        for m in _CARD.finditer(text):
            if m.end() - m.start() >= 12:
                figures = m[0].replace(" ", "").replace("-", "")
                if 12 <= len(figures) <= 19 and luhn(figures):
                    found.append((*m.span(), "card"))
        found += [(*m.span(), "phone") for m in _PHONE.finditer(text) if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def clusters(text: str) -> Iterator[list[list[tuple[int, int]]]]:
    """Candidate spans, cluster by cluster: item [i][n] starts at group i and takes in n
    more groups. A spelled-out address is a cluster with one span."""
    if "at)" in text or "at]" in text:
        for m in _SPELLED.finditer(text):
            yield [[m.span()]]
    if not _FIGURE.search(text):
        return
    for m in _CLUSTER.finditer(text):
        if m.end() - m.start() < 7:
            continue
        groups = [g.span() for g in _FIGURES.finditer(text, m.start(), m.end())]
        spans = []
        for i, (start, _) in enumerate(groups):
            for sign in "(+":
                start -= start > 0 and text[start - 1] == sign
            spans.append([(start, end) for _, end in groups[i:i + MAX_GROUPS]])
        yield spans


def span_features(text: str, start: int, end: int) -> tuple[str, ...]:
    """Features of a span as a whole; the first names the kinds it can be at all."""
    body = text[start:end]
    if "(at)" in body or "[at]" in body:
        return "email", "spelled", f"length {min(len(body) // 20, 4)}"
    figures = re.sub("[^0-9]", "", body)
    groups = _FIGURES.findall(body)
    glued = (start > 0 and text[start - 1].isalnum()) or (end < len(text) and text[end].isalnum())
    marks = "".join(sorted(set(re.sub("[0-9]", "", body))))
    n = len(figures)
    number = 12 <= n <= 19 and luhn(figures)
    address = len(groups) == 4 and marks == "." and all(len(g) <= 3 and int(g) <= 255 for g in groups)
    can = " ".join(["ip"] * address + ["card"] * number + ["phone"] * (9 <= n <= 15))
    return (can, "any", f"figures {min(n, 20)}", f"marks {marks}", f"groups {len(groups)}", f"glued {glued}",
            f"card {number} {glued}",
            f"shape {'-'.join(str(len(g)) for g in groups)} {'(' in marks}" if len(groups) <= 5 else "shape long")


class SpanModel:
    """Weights by kind and feature. A group outside all spans scores 0."""

    def __init__(self) -> None:
        self.weights: dict[tuple[str, str], float] = defaultdict(float)

    def kind_scores(self, features: tuple[str, ...]) -> list[float]:
        return [sum(self.weights.get((k, f), 0.0) for f in features) if k in features[0] else -50.0 for k in KINDS]

    def best(self, text: str, spans: list[list[tuple[int, int]]]) -> list[Span]:
        """The spans and kinds with the highest total, from the last group back."""
        n = len(spans)
        total, choice = [0.0] * (n + 1), [None] * n
        for i in range(n - 1, -1, -1):
            total[i] = total[i + 1]
            for more, (start, end) in enumerate(spans[i]):
                scores = self.kind_scores(span_features(text, start, end))
                value = max(scores) + total[i + more + 1]
                if value > total[i]:
                    total[i], choice[i] = value, (more, (start, end, KINDS[scores.index(max(scores))]))
        out, i = [], 0
        while i < n:
            if choice[i]:
                out.append(choice[i][1])
                i += choice[i][0]
            i += 1
        return out

    def fit(self, cases: list[tuple[str, list[Span]]], epochs: int = 12, rate: float = 0.3) -> SpanModel:
        """Raise the likelihood of the known spans of each text, by stochastic gradient:
        their features' counts less what the model expects."""
        lattices = []
        for text, known in cases:
            for spans in clusters(text):
                lattices.append([[(span_features(text, *s), [(*s, k) in known for k in KINDS]) for s in row] for row in spans])
        squares: dict[tuple[str, str], float] = defaultdict(lambda: 1e-6)
        for _ in range(epochs):
            for rows in lattices:
                n = len(rows)
                scores = [[self.kind_scores(f) for f, _ in row] for row in rows]
                ahead, behind = [0.0] * (n + 1), [0.0] + [-math.inf] * n
                for i in range(n - 1, -1, -1):
                    ahead[i] = _log_sum([ahead[i + 1], *(s + ahead[i + m + 1] for m, ks in enumerate(scores[i]) for s in ks)])
                for i in range(n):
                    behind[i + 1] = _log_sum([behind[i + 1], behind[i]])
                    for m, ks in enumerate(scores[i]):
                        behind[i + m + 1] = _log_sum([behind[i + m + 1], *(behind[i] + s for s in ks)])
                for i, row in enumerate(rows):
                    for m, (features, known) in enumerate(row):
                        for k, kind in enumerate(KINDS):
                            off = known[k] - math.exp(behind[i] + scores[i][m][k] + ahead[i + m + 1] - ahead[0])
                            if abs(off) > 1e-3:
                                for f in features:
                                    squares[kind, f] += off * off
                                    self.weights[kind, f] += rate * off / math.sqrt(squares[kind, f])
        self.weights = dict(self.weights)
        return self


def _log_sum(values: list[float]) -> float:
    top = max(values)
    return top + math.log(sum(math.exp(v - top) for v in values)) if top > -math.inf else top


def rewritten(text: str, known: list[Span]) -> Iterator[tuple[str, list[Span]]]:
    """The found data in other spellings: numbers without +, addresses without @."""
    for start, end, kind in known:
        body = text[start:end]
        if kind == "phone" and "(" in body:
            body = body[body.index("("):]
        elif kind == "email":
            name, host = body.split("@")
            body = f"{name} (at) {host.replace('.', ' (dot) ')}" if start % 2 else f"{name}(at){host}"
        else:
            continue
        yield f"x {body} y", [(2, 2 + len(body), kind)]


def train_spans(texts: list[str]) -> SpanModel:
    """Learn from what the patterns find in some texts. Without any, nothing is added."""
    cases = [(t, plain_spans(t)) for t in texts]
    cases += [c for text, known in cases for c in rewritten(text, known)]
    return SpanModel().fit([(t, known) for t, known in cases])


def find_spans(model: SpanModel, text: str) -> tuple[list[Span], list[Span]]:
    """The patterns' spans, and these with the model's spans that meet none of them."""
    plain = plain_spans(text)
    # How far the spans reach that start before a place.
    starts, reach = [s[0] for s in plain], [0, *accumulate((s[1] for s in plain), max)]
    more = [s for spans in clusters(text) for s in model.best(text, spans) if reach[bisect_left(starts, s[1])] <= s[0]]
    return plain, sorted(plain + more, key=lambda s: (s[0], KINDS.index(s[2])))


def sampled_texts(docs: DataFrame, most: int = SAMPLE_DOCUMENTS) -> list[str]:
    """Up to ``most`` different texts with figures or address signs, the same at each run. A
    hash picks about a fifth more than that where they lie, and only those are sorted
    and sent, however large the table is."""
    usable = docs.filter((F.length("text") <= MAX_CHARS) & F.col("text").rlike("[0-9]{3}|@")).select(
        "text", F.xxhash64("text").alias("hash"))
    texts = usable.agg(F.approx_count_distinct("hash", 0.02)).first()[0]
    picked = usable.filter(F.pmod("hash", F.lit(max(texts, 1))) < int(1.2 * most)).distinct()
    return [r.text for r in picked.orderBy("hash", "text").limit(most).collect()]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in each whole text of (doc_id, text): doc_id, n_email, n_ip, n_card and
    n_phone of the patterns' spans, those spans as text, ``base``, and ``spans`` with
    what the model adds, as kind:start:end with commas between. Null texts are empty.

    The model learns from a bounded sample: SAMPLE_DOCUMENTS texts of up to MAX_CHARS
    characters with figures in them, chosen by a hash. An empty table gives no rows, and
    repeated rows are kept."""
    model = train_spans(sampled_texts(docs))
    listed = lambda spans: ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)

    def found(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            plain, every = find_spans(model, text or "")
            rows.append([*(sum(s[2] == k for s in plain) for k in KINDS), listed(plain), listed(every)])
        return pd.DataFrame(rows, columns=[*(f"n_{k}" for k in KINDS), "base", "spans"])

    schema = ", ".join([*(f"n_{k} long" for k in KINDS), "base string", "spans string"])
    return docs.select("doc_id", F.pandas_udf(found, schema)("text").alias("_found")).select("doc_id", "_found.*")
