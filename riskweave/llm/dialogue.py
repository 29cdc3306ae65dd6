"""Dialogues rendered once per participant, for training a model on each side of a conversation.

In each rendering one speaker is the assistant, whose turns are trained on,
and everyone else is a user with a name. All work is done by built-in column
functions.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Turn numbers that one row of the result spans. Nearly all dialogues fit in one row.
PART_TURNS = 256
START, END = "<|im_start|>", "<|im_end|>"
#: A speaker that sets the scene for everyone and is never rendered as the assistant.
SYSTEM = "system"


def _pieces(turns: Column, speaker: Column) -> Column:
    """Per turn its header, its text with the end mark, and whether it is trained on."""
    def piece(turn: Column) -> Column:
        own = F.coalesce(turn["speaker"] == speaker, F.lit(False))
        role = (F.when(own, "assistant").when(turn["speaker"] == SYSTEM, SYSTEM).when(turn["speaker"].isNull(), "user")
                .otherwise(F.concat(F.lit("user name="), turn["speaker"])))
        return F.struct(F.concat(F.lit(START), role, F.lit("\n")).alias("head"),
                        F.concat(turn["text"], F.lit(END)).alias("body"), own.alias("own"))

    return F.transform(turns, piece)


def _mask(pieces: Column) -> Column:
    """Where the trained parts of the rendered text begin and how long they are."""
    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def add(sofar: Column, p: Column) -> Column:
        start, length = sofar["at"] + F.length(p["head"]), F.length(p["body"])
        span = F.struct(start.alias("start"), length.alias("length"))
        return F.struct((start + length + 1).alias("at"),
                        F.when(p["own"], F.array_append(sofar["spans"], span)).otherwise(sofar["spans"]).alias("spans"))

    return F.aggregate(pieces, empty, add, lambda sofar: sofar["spans"])


def rotate_perspectives(turns: DataFrame, conversation_col: str = "conv_id", turn_col: str = "turn",
                        speaker_col: str = "role", text_col: str = "text", part_turns: int = PART_TURNS) -> DataFrame:
    """One row per conversation, participant and part: the dialogue from that participant's side.

    Columns: ``conversation_col``, ``assistant`` (the participant), ``part``
    (from 0, in order), ``n_turns``, ``text`` and ``mask`` (start and length of
    each trained stretch of ``text``, in characters: the participant's words
    and the end mark after them). The parts of a dialogue joined together are
    the whole of it. A part spans ``part_turns`` turn numbers, so a dialogue of
    any length is rendered by many tasks.

    Turns are ordered by number, then speaker, then text. A row that repeats
    conversation, number, speaker and text is one turn. Turns without a number
    come in a last part. Null texts are empty; a turn without a speaker is by
    a nameless user. Conversations with neither a named speaker other than the
    system nor an id give no rows. Other columns are not carried.
    """
    number = F.col(turn_col).cast("bigint")
    rows = turns.where(F.col(conversation_col).isNotNull()).select(
        F.col(conversation_col).alias("conversation"), number.alias("turn"), F.col(speaker_col).cast("string").alias("speaker"),
        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text")).distinct()
    span = F.coalesce(F.floor(F.col("turn") / part_turns), F.lit((1 << 63) - 1))
    # Numbered spans can have gaps, the parts of a dialogue have none.
    parts = (rows.groupBy("conversation", span.alias("span"))
             .agg(F.sort_array(F.collect_list(F.struct("turn", "speaker", "text"))).alias("turns")))
    speakers = (rows.where((F.col("speaker") != SYSTEM)).groupBy("conversation", "speaker").agg(F.lit(1).alias("one"))
                .select("conversation", F.col("speaker").alias("assistant")))
    order = rows.groupBy("conversation", span.alias("span")).agg(F.lit(1).alias("one")).groupBy("conversation").agg(
        F.sort_array(F.collect_list("span")).alias("spans")).select("conversation", F.posexplode("spans").alias("part", "span"))
    pieces = (parts.join(order, ["conversation", "span"]).join(speakers, "conversation")
              .select("conversation", "assistant", "part",
                      _pieces(F.col("turns"), F.col("assistant")).alias("pieces")))
    text = F.concat_ws("", F.transform("pieces", lambda p: F.concat(p["head"], p["body"], F.lit("\n"))))
    return pieces.select(F.col("conversation").alias(conversation_col), "assistant", "part",
                         F.size("pieces").alias("n_turns"), text.alias("text"), _mask(F.col("pieces")).alias("mask"))


def conversation_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored conversation from the side of each of its participants."""
    return rotate_perspectives(spark.read.parquet(os.path.join(data_dir, "conversations.parquet")))
