"""Multi-party chat formatting: the same dialogue from every participant's seat."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Dialogues are rendered in parts of so many turn numbers, so that the length of one
#: training example, and of a row, doesn't grow with the conversation. The system turns of
#: the first part open every other part too.
PART_TURNS = 512
NARRATOR = "system"


def rotate_perspectives(turns: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """Render every conversation of (conv_id, turn, role, text) once for each of its
    participants: that speaker as the assistant, the others as users with their
    names, the system turns as they are.

    Returns conv_id, participant, part, n_turns, text and mask: the character
    spans (start, end) of the text to train on, which are the assistant's words and
    the end mark after them. Turns go by number, then role and text.

    Exactly repeated turns are rendered once. A null role is the participant
    ``unknown``; a null text is an empty turn; a null turn number comes first; turns
    without conversation belong to none and are left out. A conversation that has
    only system turns has no participant and gives no row."""
    said = turns.filter("conv_id is not null").select(
        "conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("unknown")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text")).distinct()
    said = said.withColumn("part", F.coalesce(F.expr(f"turn div {part_turns}"), F.lit(0).cast("long")))
    later = said.filter("part > 0").select("conv_id", F.col("part").alias("_later")).distinct()
    opening = said.filter((F.col("role") == NARRATOR) & (F.col("part") <= 0)).join(later, "conv_id")
    said = said.unionByName(opening.withColumn("part", F.col("_later")).drop("_later"))
    seats = said.filter(F.col("role") != NARRATOR).select("conv_id", F.col("role").alias("participant")).distinct()
    own = F.col("role") == F.col("participant")
    head = F.concat(F.lit("<|im_start|>"), F.when(own, "assistant").when(F.col("role") == NARRATOR, NARRATOR)
                    .otherwise(F.concat(F.lit("user name="), "role")), F.lit("\n"))
    seen = said.join(seats, "conv_id").select(
        "conv_id", "participant", "part",
        F.struct("turn", "role", "text", head.alias("head"), own.alias("own")).alias("_turn"))
    dialogues = seen.groupBy("conv_id", "participant", "part").agg(F.array_sort(F.collect_list("_turn")).alias("_turns"))
    tail = "<|im_end|>\n"
    size = lambda t: F.length(t["head"]) + F.length(t["text"]) + len(tail)
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("mask"))
    mask = F.aggregate("_turns", start, lambda done, t: F.struct(
        (done["at"] + size(t)).alias("at"),
        F.when(t["own"], F.concat(done["mask"], F.array(F.struct(
            (done["at"] + F.length(t["head"])).alias("start"), (done["at"] + size(t) - 1).alias("end")))))
        .otherwise(done["mask"]).alias("mask")), lambda done: done["mask"])
    return dialogues.select(
        "conv_id", "participant", "part", F.size("_turns").cast("long").alias("n_turns"),
        F.array_join(F.transform("_turns", lambda t: F.concat(t["head"], t["text"], F.lit(tail))), "").alias("text"),
        mask.alias("mask"))
