"""Group failure messages by their shape, learning which words vary.

Messages of equal length in words start as one group.  A group is described
well enough once the words that all its messages share hold a set part of the
longest one; the other words are then its variables.  Otherwise the group is
split by the words at one position, and its parts are looked at in the next
round.

Which position?  Words that change together belong together: the sentence that
names the problem differs in many places at once, while a step's name or an
error number differs alone.  Positions that change together have the same word
counts, so these are compared instead of pairs of words.  The split goes to the
positions that fix the most characters for each group that it adds.

Every round counts (group, position, word), combined before the shuffle; the
rounds depend on how deep the shapes branch, not on the number of messages.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobwatch.session import checkpointed

VARIABLE = "<*>"


def _group_facts(messages: DataFrame, min_kept: float) -> DataFrame:
    """``group, varying, split``: positions that vary, and the one to split at (NULL if the group is done)."""
    places = (messages.select("group", F.posexplode("words").alias("at", "word"))
              .groupBy("group", "at", "word").agg(F.count(F.lit(1)).alias("n"))
              .groupBy("group", "at").agg(F.count(F.lit(1)).alias("words"), F.sum(F.col("n").cast("double") * F.col("n")).alias("spread"),
                                          F.sum(F.col("n") * F.length("word")).alias("chars"), F.max(F.length("word")).alias("longest")))
    together = (places.groupBy("group", "words", "spread")
                .agg(F.sum("chars").alias("chars"), F.min("at").alias("at"), F.collect_list("at").alias("places"),
                     F.sum(F.when(F.col("words") == 1, F.col("longest")).otherwise(0)).alias("shared")))
    gain = F.when(F.col("words") > 1, F.struct((F.col("chars") / (F.col("words") - 1)).alias("gain"), (-F.col("at")).alias("at")))
    longest = messages.groupBy("group").agg(F.max("chars").alias("longest"))
    return (together.groupBy("group").agg(F.sum("shared").alias("shared"), F.max(gain).alias("best"),
                                          F.flatten(F.collect_list(F.when(F.col("words") > 1, F.col("places")))).alias("varying"))
            .join(longest, "group")
            .select("group", "varying", F.when(F.col("shared") < min_kept * F.col("longest"), -F.col("best.at")).alias("split")))


def learn_templates(messages: DataFrame, min_kept: float = 0.5) -> DataFrame:
    """``key, template`` for distinct messages (``key``, ``message``).

    In every message, the words kept by its template hold at least
    ``min_kept`` of the characters, white space aside.
    """
    words = F.regexp_extract_all("message", F.lit(r"(?U)\S+"), F.lit(0))
    waiting = messages.select("key", words.alias("words"))
    done = [waiting.where(F.size("words") == 0).select("key", F.lit("").alias("template"))]
    waiting = checkpointed(waiting.where(F.size("words") > 0).select(
        "key", "words", F.size("words").cast("long").alias("group"), F.length(F.array_join("words", "")).alias("chars")))
    while waiting.limit(1).count():
        placed = checkpointed(waiting.join(_group_facts(waiting, min_kept), "group"))
        template = F.transform("words", lambda word, at: F.when(F.array_contains("varying", at), VARIABLE).otherwise(word))
        done.append(placed.where(F.col("split").isNull()).select("key", F.array_join(template, " ").alias("template")))
        waiting = checkpointed(placed.where(F.col("split").isNotNull()).select(
            "key", "words", F.xxhash64("group", "split", F.get("words", F.col("split"))).alias("group"), "chars"))
    return reduce(DataFrame.unionByName, done)


def message_templates(history: DataFrame) -> DataFrame:
    """``instance_id, template`` of every failed history row that has a message.

    Rows carry their message's digest only, so its text is shuffled once
    however many rows repeat it.
    """
    failed = history.where((F.col("run_status") == 0) & F.col("message").isNotNull()).select("instance_id", F.md5("message").alias("key"), "message")
    templates = learn_templates(failed.select("key", "message").distinct())
    return failed.select("instance_id", "key").distinct().join(templates, "key").select("instance_id", "template")
