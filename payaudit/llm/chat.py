"""Dialogues with several speakers as chat training texts, one for each point of view.

Chat models learn one side of a dialogue. Here every speaker takes that side in turn: the same
dialogue is written once per speaker, with that speaker as the assistant and all others as users
with names, and only the assistant's own words are learned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payaudit.llm import text as T

# Markers around each message.
START, END = "<|im_start|>", "<|im_end|>"
SYSTEM = "system"


def _pieces(message: Column, speaker: Column) -> Column:
    """A message as three pieces of text, of which the middle one is learned if the speaker wrote it."""
    own = message["name"] == speaker
    head = (F.when(own, F.lit("assistant")).when(message["name"] == SYSTEM, F.lit(SYSTEM))
            .otherwise(F.concat(F.lit("user name="), message["name"])))
    return F.array(F.struct(F.concat(F.lit(START), head, F.lit("\n")).alias("text"), F.lit(False).alias("learned")),
                   F.struct(F.concat(message["text"], F.lit(END)).alias("text"), own.alias("learned")),
                   F.struct(F.lit("\n").alias("text"), F.lit(False).alias("learned")))


def rotate_perspectives(messages: DataFrame) -> DataFrame:
    """Write each dialogue once for every speaker other than the system.

    `messages` has conv_id, turn, role (the speaker's name) and text. Columns: conv_id, speaker, text
    and mask, which gives the lengths in characters of the text's pieces in order and whether each is
    learned. A text holds its whole dialogue, however long.

    NULL and blank roles are a speaker named unknown, NULL texts are empty, and markers inside texts
    and names are broken up. Repeated rows count once; different rows of one turn follow by name and
    text. Rows without conv_id or turn have no place in a dialogue and are left out. Dialogues with
    system messages only, and empty tables, give no rows. Other columns are ignored.
    """
    plain = lambda c: F.replace(F.coalesce(c, F.lit("")), F.lit("<|"), F.lit("< |"))
    name = F.regexp_replace(F.btrim(plain(F.col("role"))), r"\s+", "_")
    placed = (messages.filter("conv_id is not null and turn is not null")
              .select("conv_id", "turn", F.when(name == "", F.lit("unknown")).otherwise(name).alias("name"), plain(F.col("text")).alias("text")))
    dialogues = placed.groupBy("conv_id").agg(F.sort_array(F.collect_set(F.struct("turn", "name", "text"))).alias("messages"))
    speakers = F.array_distinct(F.filter(F.transform("messages", lambda m: m["name"]), lambda name: name != SYSTEM))
    written = (dialogues.withColumn("speaker", F.explode(speakers))
               .select("conv_id", "speaker", T.let(
                   F.flatten(F.transform("messages", lambda m: _pieces(m, F.col("speaker")))),
                   lambda pieces: F.struct(
                       F.array_join(F.transform(pieces, lambda p: p["text"]), "").alias("text"),
                       F.transform(pieces, lambda p: F.struct(F.char_length(p["text"]).alias("length"), p["learned"].alias("learned"))).alias("mask")),
               ).alias("written")))
    return written.select("conv_id", "speaker", "written.*")
