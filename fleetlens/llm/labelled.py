"""Choosing labelled documents to train a classifier on."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.simhash import fingerprint

#: Training takes at most so many documents of each class, none longer than MAX_CHARS.
PER_CLASS = 2500
MAX_CHARS = 10_000
#: Texts whose fingerprints differ in so many bits or fewer are copies; one is enough.
COPY_BITS = 6


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training, for measuring accuracy: one in five,
    by its id. A document without id isn't."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def training_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int = PER_CLASS,
                    max_chars: int = MAX_CHARS) -> pd.DataFrame:
    """(text, label) of at most ``per_class`` labelled documents of each class that
    aren't held out, chosen by a hash of their ids. Null labels and texts are
    passed over, and so are copies, whose chance words would look telling. The ids, and so the broadcast, are bounded by ``per_class``."""
    usable = labels.filter(~held_out(F.col("doc_id"))).select("doc_id", F.col(label).alias("label"))
    order = F.xxhash64("doc_id", F.lit(label))
    chosen = [usable.filter(F.col("label") == c).distinct().orderBy(order).limit(per_class) for c in (0, 1)]
    texts = docs.select("doc_id", "text").filter(F.length("text") <= max_chars)
    found = texts.join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").select("doc_id", "text", "label")
    sample = found.toPandas().sort_values(["doc_id", "text", "label"], ignore_index=True)
    prints, kept = np.array([fingerprint(t) for t in sample["text"]], np.int64), np.ones(len(sample), bool)
    for i in range(len(prints)):
        if kept[i]:
            kept[i + 1:] &= np.bitwise_count(prints[i + 1:] ^ prints[i]) > COPY_BITS
    return sample.loc[kept, ["text", "label"]].reset_index(drop=True)
