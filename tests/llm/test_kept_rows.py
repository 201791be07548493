"""What the text operators keep: a table's own columns, long conversations, clean documents."""

import numpy as np

from fleetlens.llm.decontamination import drop_contaminated
from fleetlens.llm.labelled import held_out
from fleetlens.llm.mixing import mix_documents
from fleetlens.llm.perspectives import rotate_perspectives
from fleetlens.llm.rows import read
from fleetlens.llm.simhash import keep_one_of_each
from fleetlens.llm.toxicity import drop_toxic, toxicity_by_document

OWN = ["_key", "_key2", "_copy", "_words", "_piece", "_others", "root", "toxic_score", "print"]


def test_columns_of_the_table_come_back_as_they_were(spark):
    # Made-up documents whose further columns have the names of working columns.
    rows = [(i, f"plain words number {i} of a text that nobody has copied {i * i}", "web", *[f"{c}{i}" for c in OWN]) for i in range(20)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "source", *OWN])
    bench = spark.createDataFrame([("b", "nothing of this stands in any of the documents that the test makes up")], "item_id string, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(20)], "doc_id long, toxic int")
    for kept in (drop_contaminated(docs, bench), keep_one_of_each(docs), mix_documents(docs), drop_toxic(docs, labels)):
        assert kept.columns == docs.columns
        for r in kept.collect():
            assert tuple(r)[3:] == rows[r.doc_id][3:]


def test_later_parts_of_a_conversation_open_with_its_system_turns(spark):
    # A made-up chat of 25 turns.
    turns = [(1, 0, "system", "Be kind."), *[(1, t, "ann" if t % 2 else "bob", f"turn {t}") for t in range(1, 25)], (2, 0, "ann", "hi")]
    found = rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"), part_turns=10)
    texts = {(r.conv_id, r.participant, r.part): r for r in found.collect()}
    assert set(texts) == {(1, who, part) for who in ("ann", "bob") for part in (0, 1, 2)} | {(2, "ann", 0)}
    for (conv, _, part), r in texts.items():
        assert r.text.startswith("<|im_start|>system\nBe kind.<|im_end|>\n") == (conv == 1)
        assert r.text.count("Be kind.") == (conv == 1) and r.n_turns == r.text.count("<|im_start|>")
    assert "turn 9<" in texts[1, "ann", 0].text and "turn 10<" in texts[1, "ann", 1].text


def test_held_out_documents_are_told_apart(spark, tables_dir):
    larger = tables_dir.replace("sf0.01", "sf0.1")
    labels = read(spark, larger, "labels", "doc_id", "toxic").filter("toxic is not null")
    scored = toxicity_by_document(read(spark, larger, "documents", "doc_id", "text"), labels)
    rows = scored.filter(held_out(scored.doc_id)).join(labels, "doc_id").select("toxic", "predicted").collect()
    right = {c: np.mean([r.predicted == c for r in rows if r.toxic == c]) for c in (0, 1)}
    assert right[1] >= 0.85 and right[0] >= 0.9
