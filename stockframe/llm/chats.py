"""Dialogues rendered once from the view of each participant."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from stockframe.llm.corpus import read_table

#: Text around one turn. Only the assistant's words and closing mark are learned.
OPEN, CLOSE = "<|{role}|>", "<|end|>\n"
#: Role whose turns set the scene: it never speaks and is never rotated.
NARRATOR = "system"
#: Turn numbers that one rendered part spans.
PART_TURNS = 64


def _plain(text: Column) -> Column:
    """``text`` without anything that reads as a mark."""
    return F.replace(F.replace(text, F.lit("<|"), F.lit("<\\|")), F.lit("|>"), F.lit("\\|>"))


def perspectives(
    turns: DataFrame, chat_col: str = "conv_id", turn_col: str = "turn", speaker_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """One training text per chat, participant and part, with the spans that are learned.

    Each participant is the assistant once; the others are users who carry
    their names; ``mask`` lists (start, end) code points of ``text`` spoken by
    the assistant. Concatenating ``text`` by ``part`` gives the whole dialogue;
    a part spans ``PART_TURNS`` turn numbers, so that a chat of any length is
    never gathered whole. Exact copies of a turn count once. Turns without a
    number come first, in part -1; an empty or null text is an empty turn; a
    turn without a speaker is spoken by ``unknown``. Equal turn numbers are
    ordered by speaker and text. A chat that has only a narrator gives no row.
    Marks inside names and texts get a backslash before their bar, so that no
    participant can open or close a turn.
    """
    told = turns.select(
        F.col(chat_col).alias("chat_id"),
        F.col(turn_col).cast("long").alias("turn"),
        F.coalesce(F.col(speaker_col), F.lit("unknown")).alias("speaker"),
        F.coalesce(F.col(text_col), F.lit("")).alias("words"),
    ).distinct()
    speakers = told.where(F.col("speaker") != NARRATOR).select(F.col("chat_id").alias("chat"), F.col("speaker").alias("assistant")).distinct()
    told = told.withColumn("part", F.coalesce(F.floor(F.col("turn") / PART_TURNS), F.lit(-1)))
    parts = told.groupBy("chat_id", "part").agg(F.sort_array(F.collect_list(F.struct("turn", "speaker", "words"))).alias("turns"))
    seen = parts.join(speakers, F.col("chat_id").eqNullSafe(F.col("chat")))

    own = lambda t: t["speaker"] == F.col("assistant")
    narrated = lambda t: t["speaker"] == NARRATOR
    name = lambda t: F.when(own(t), "assistant").when(narrated(t), NARRATOR).otherwise(F.concat(F.lit("user name="), _plain(t["speaker"])))
    before, after = OPEN.split("{role}")
    pieces = F.transform(
        "turns", lambda t: F.struct(F.concat(F.lit(before), name(t), F.lit(after)).alias("head"), F.concat(_plain(t["words"]), F.lit(CLOSE)).alias("body"), own(t).alias("learned"))
    )
    state = "struct<at:int,mask:array<struct<start:int,end:int>>>"

    def measure(done, piece):
        start = done["at"] + F.length(piece["head"])
        end = start + F.length(piece["body"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(piece["learned"], F.concat(done["mask"], span)).otherwise(done["mask"]).alias("mask")).cast(state)

    empty = F.struct(F.lit(0).alias("at"), F.array().alias("mask")).cast(state)
    return seen.withColumn("pieces", pieces).select(
        "chat_id",
        "assistant",
        "part",
        F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"])), "").alias("text"),
        F.aggregate("pieces", empty, measure, lambda done: done["mask"]).alias("mask"),
    )


def conversation_perspectives(spark: SparkSession, root: str) -> DataFrame:
    """Every conversation from the view of each of its speakers."""
    return perspectives(read_table(spark, root, "conversations"))
