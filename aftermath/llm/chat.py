"""Keep whole conversations of a log, and render them for training.

Chat services log a conversation again after each turn, so most logged ones are the beginning of a longer one.
Every conversation gets a running hash of its turns.  A conversation whose last hash stands in the middle of
another is a snapshot of it and goes; of equal conversations one stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aftermath.llm.staging import saved

PART = 512  # turn numbers handled together unless stated: longer conversations are hashed and rendered in parts
OPEN, CLOSE = "<|im_start|>", "<|im_end|>"


def _numbered(turns: DataFrame, id_column: str, turn_column: str, part_turns: int = PART) -> DataFrame:
    number = F.coalesce(F.col(turn_column).cast("long"), F.lit(-1))
    return turns.select(F.col(id_column).alias("id"), number.alias("turn"), F.floor(number / part_turns).alias("part"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def running_hashes(turns: DataFrame, id_column: str = "conv_id", turn_column: str = "turn") -> DataFrame:
    """``id``, ``turn``, ``key`` and ``last``: the hash of each conversation up to each turn, and whether it ends there.

    Turn hashes include the turn's number, so their sums tell the order.  Sums are built within parts and then
    over parts: no task holds a whole long conversation.
    """
    each = _numbered(turns, id_column, turn_column).select("id", "part", "turn", F.xxhash64("turn", "role", "text").alias("h")).distinct()
    # Both halves of the hash are summed apart, which can't overflow.
    halves = [F.shiftright("h", 32), F.col("h").bitwiseAND(0xFFFFFFFF)]
    by_turn = saved(each.groupBy("id", "part", "turn").agg(*[F.sum(h).alias(f"s{k}") for k, h in enumerate(halves)], F.count("*").alias("s2")))
    sums = ["s0", "s1", "s2"]
    parts = by_turn.groupBy("id", "part").agg(*[F.sum(s).alias(f"all_{s}") for s in sums])
    over_parts = Window.partitionBy("id").orderBy("part")
    earlier = [F.coalesce(F.sum(f"all_{s}").over(over_parts.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias(f"before_{s}") for s in sums]
    parts = parts.select("id", "part", *earlier, F.lead("part").over(over_parts).isNull().alias("last_part"))
    inside = Window.partitionBy("id", "part").orderBy("turn")
    running = by_turn.select("id", "part", "turn", *[F.sum(s).over(inside).alias(s) for s in sums], F.lead("turn").over(inside).isNull().alias("ends"))
    key = F.xxhash64(*[F.col(s) + F.col(f"before_{s}") for s in sums])
    return running.join(parts, ["id", "part"]).select("id", "turn", key.alias("key"), (F.col("ends") & F.col("last_part")).alias("last"))


def maximal_conversations(turns: DataFrame, id_column: str = "conv_id", turn_column: str = "turn") -> DataFrame:
    """Ids of the conversations that are no beginning of another one; of equal ones the smallest id."""
    hashes = saved(running_hashes(turns, id_column, turn_column))
    whole = hashes.where("last").groupBy("key").agg(F.min("id").alias("id"))
    longer = hashes.where("NOT last").select("key").distinct()
    return whole.join(longer, "key", "left_anti").select(F.col("id").alias(id_column))


def render_conversations(turns: DataFrame, id_column: str = "conv_id", turn_column: str = "turn", part_turns: int = PART) -> DataFrame:
    """Maximal conversations as training text.

    ``turns`` has ``role`` and ``text`` besides the id and the turn's number.  Returns the id, ``part`` (turn numbers
    in steps of ``part_turns``; most conversations have the part 0 only), ``n_turns`` and ``text``: each turn between ``<|im_start|>``
    with the role and ``<|im_end|>``.  These markers are broken up where a text or role holds them.  A text never exceeds
    ``part_turns`` turn numbers, which bounds a task's memory; set it above the longest conversation to get every one whole.

    Null roles and texts count as empty, and a turn without a number comes first, in part -1.  A row that repeats
    another exactly counts once; different rows with the same number stand in the order of role and text.  Rows
    with a null id are left out, other columns are ignored, an empty table gives an empty one.
    """
    known = turns.where(F.col(id_column).isNotNull())
    kept = saved(maximal_conversations(known, id_column, turn_column)).withColumnRenamed(id_column, "id")
    rows = _numbered(known, id_column, turn_column, part_turns).join(kept, "id", "left_semi")
    ordered = F.array_sort(F.collect_set(F.struct("turn", "role", "text")))
    safe = lambda c: F.replace(c, F.lit("<|"), F.lit("< |"))
    shown = F.transform("turns", lambda t: F.concat(F.lit(OPEN), safe(t["role"]), F.lit("\n"), safe(t["text"]), F.lit(CLOSE + "\n")))
    return rows.groupBy("id", "part").agg(ordered.alias("turns")).select(F.col("id").alias(id_column), "part", F.size("turns").alias("n_turns"), F.array_join(shown, "").alias("text"))
