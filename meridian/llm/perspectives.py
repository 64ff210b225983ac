"""Chat training texts from every participant's point of view.

A dialogue between several speakers is rendered once for each of them: that
speaker's turns become those of the assistant, which the model learns, and all
others become turns of named users, which it only reads.  Everything is
expressed in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm.joins import read_table

#: Speakers that give instructions and are never taken as the assistant.
INSTRUCTORS = ("system",)
#: A dialogue of more turn numbers than this is rendered in parts, which bounds the size of a row.
PART_TURNS = 256


def _name(speaker: Column) -> Column:
    """A speaker's name without white space and markup characters, so that it fits into a header."""
    return F.regexp_replace(speaker, r"[\s<>|=]+", "_")


def rotate_turns(turns: DataFrame, speaker: str = "role") -> DataFrame:
    """(conv_id, perspective, first_turn, turn, header, content, learnt): each turn once for each participant.

    ``turns`` has conv_id, turn, text and the column named by ``speaker``.
    Turns of the perspective's speaker are learnt.  Turns without a speaker are
    those of an unnamed user; null texts count as empty.  Turns without a
    conv_id belong to no dialogue and are left out, and so are dialogues in
    which nobody but instructors speaks.
    """
    own = turns.where("conv_id is not null").select("conv_id", "turn", F.col(speaker).alias("speaker"), F.coalesce("text", F.lit("")).alias("content"))
    speakers = F.collect_set(F.when(~F.col("speaker").isin(*INSTRUCTORS), F.col("speaker")))
    dialogues = own.groupBy("conv_id").agg(F.min("turn").alias("first_turn"), speakers.alias("speakers"))
    participants = dialogues.select("conv_id", "first_turn", F.explode("speakers").alias("perspective"))
    learnt = F.coalesce(F.col("speaker") == F.col("perspective"), F.lit(False))
    header = (
        F.when(learnt, F.lit("assistant"))
        .when(F.col("speaker").isin(*INSTRUCTORS), F.col("speaker"))
        .when(F.col("speaker").isNull(), F.lit("user"))
        .otherwise(F.concat(F.lit("user name="), _name(F.col("speaker"))))
    )
    return own.join(participants, "conv_id").select("conv_id", "perspective", "first_turn", "turn", header.alias("header"), "content", learnt.alias("learnt"))


def render_dialogues(rotated: DataFrame) -> DataFrame:
    """(conv_id, perspective, part, text, mask_starts, mask_ends, n_turns) from rotated turns.

    Every turn is written as ``<|im_start|>header``, a line break, its content,
    ``<|im_end|>`` and a line break.  The mask arrays hold the character ranges
    to learn: contents and end marks of the assistant.  Turns come in order of
    their number, those without one first, and equal numbers in order of header
    and content.  Dialogues of more than ``PART_TURNS`` turn numbers continue in further
    parts, counted from their first turn.
    """
    before, after = F.concat(F.lit("<|im_start|>"), "header", F.lit("\n")), F.lit("<|im_end|>\n")
    turn = F.struct("turn", "header", "content", "learnt", F.length(before).alias("lead"), F.concat(before, "content", after).alias("line"))
    part = F.coalesce(F.floor((F.col("turn") - F.col("first_turn")) / PART_TURNS), F.lit(0)).cast("long")
    grouped = rotated.groupBy("conv_id", "perspective", part.alias("part")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts"), F.array().cast("array<int>").alias("ends"))

    def add(done: Column, one: Column) -> Column:
        end = done["at"] + F.length(one["line"])
        starts, ends = F.array(done["at"] + one["lead"]), F.array(end - 1)
        return F.struct(
            end.alias("at"),
            F.when(one["learnt"], F.concat(done["starts"], starts)).otherwise(done["starts"]).alias("starts"),
            F.when(one["learnt"], F.concat(done["ends"], ends)).otherwise(done["ends"]).alias("ends"),
        )

    masks = F.aggregate("turns", nothing, add)
    return grouped.withColumn("masks", masks).select(
        "conv_id", "perspective", "part", F.array_join("turns.line", "").alias("text"),
        F.col("masks.starts").alias("mask_starts"), F.col("masks.ends").alias("mask_ends"), F.size("turns").alias("n_turns"),
    )


def run_perspectives(spark: SparkSession, base_dir: str) -> DataFrame:
    """All ``conversations``, rendered from the point of view of each participant."""
    return render_dialogues(rotate_turns(read_table(spark, base_dir, "conversations")))
