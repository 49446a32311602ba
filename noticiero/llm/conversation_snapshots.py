"""Logged conversations rendered for chat training, without their earlier snapshots.

Chat services log the whole conversation at each turn, so most logs are the
beginning of a longer one.  A rolling hash over the turns gives each
conversation the hashes of all its beginnings.  Anti-joins drop what another
conversation continues, and all but one of equal conversations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noticiero.session import cut_lineage
from noticiero.sources.tables import read_table


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """conv_id, turns: the conversations that no other one continues or repeats.

    turns: conv_id, turn, role, text.  Rows are ordered by turn, then role and
    text; exact repeats of a row count once, null texts and roles as empty.  Of
    equal conversations the smallest conv_id stays.  Rows without conv_id form
    one conversation.  A conversation is one row of the result.
    """
    plain = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    chats = plain.groupBy("conv_id").agg(F.sort_array(F.collect_set(F.struct("turn", "role", "text"))).alias("turns"))
    start = F.struct(F.lit(17).cast("bigint").alias("a"), F.lit(71).cast("bigint").alias("b"))
    step = lambda h, t: F.struct(
        F.xxhash64(h["a"], t["role"], t["text"]).alias("a"), F.xxhash64(t["text"], h["b"], t["role"]).alias("b")
    )
    rolled = F.aggregate("turns", F.array(start), lambda seen, t: F.array_append(seen, step(F.element_at(seen, -1), t)))
    chats = cut_lineage(chats.withColumn("marks", F.slice(rolled, 2, F.size("turns"))))
    whole = chats.select("conv_id", F.element_at("marks", -1).alias("mark"))
    begun = chats.select(F.explode(F.slice("marks", 1, F.size("marks") - 1)).alias("mark")).distinct()
    first = whole.groupBy("mark").agg(F.min("conv_id").alias("conv_id"))
    kept = first.join(begun, "mark", "left_anti").select("conv_id")
    return chats.join(kept, chats["conv_id"].eqNullSafe(kept["conv_id"]), "left_semi").select("conv_id", "turns")


def render_conversations(chats: DataFrame, opening: str = "<|{role}|>\n", closing: str = "<|end|>\n") -> DataFrame:
    """conv_id, n_turns, text: each conversation as one text, a marked section for each turn.

    Markers that a turn itself contains are broken up, so that only real turns open sections.
    """
    before, after = opening.split("{role}")
    safe = lambda s: F.replace(s, F.lit("<|"), F.lit("< |"))
    section = lambda t: F.concat(F.lit(before), safe(t["role"]), F.lit(after), safe(t["text"]), F.lit(closing))
    return chats.select("conv_id", F.size("turns").alias("n_turns"), F.array_join(F.transform("turns", section), "").alias("text"))


def chat_texts_tables(spark: SparkSession, root: str) -> DataFrame:
    """The conversations table as chat training texts."""
    return render_conversations(maximal_conversations(read_table(spark, root, "conversations")))
