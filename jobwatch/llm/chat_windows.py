r"""Format conversations as training windows of a limited number of tokens.

Each turn is written as ``<turn ROLE>``, its text and ``</turn>``, on lines of
their own.  Where a text holds such a mark itself, one more backslash goes in
front of it, and reading takes it away again; so texts come back as they were.

A long conversation becomes several windows.  Running sums of the turns' tokens
say where windows begin, so that none cuts a turn:

* Half of the room for new turns is one *step*.  The turns that begin within
  one step make a window; one longer than a step has a window of its own.
* Every window begins with the conversation's system turn, if its first turn
  is one.
* Then come the last turns before the window, up to ``history`` tokens.
* Repeated turns are context only: the loss mask covers each assistant text
  once, in the window where it is new.

A window exceeds its budget only if a single turn does, as turns are never cut.

A conversation may hold any share of all rows.  So turns are dealt over tasks
by conversation and thousand of turn numbers, and windows end there; what the
next thousand needs as context is sent to it as well.

Defined results: a NULL text or role counts as empty, and turns without a
number come last.  Turns of one number stand in order of role and text, and
repeated rows are turns of their own.  NULL is a conversation id like any
other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUDGET = 2048
HISTORY = 256
# Tokens that a turn's marks take.
TURN_TOKENS = 4
TURNS_PER_TASK = 1000
# Most turns that a window repeats from the thousand before its own.
HISTORY_TURNS = 20
LAST = 2 ** 53  # the "thousand" of turns without a number

MARK = r"(\\*</?turn)"
END = "\n</turn>\n"
TURN = r"(?s)<turn ([^\n]*)>\n(.*?)\n</turn>\n"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, MARK, r"\\$1")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"\\" + MARK, "$1")


def _role_line(role: Column) -> Column:
    return F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))


def _role_of(line: Column) -> Column:
    return F.replace(F.replace(line, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def _dealt_turns(conversations: DataFrame) -> DataFrame:
    """Turns with their ``part`` (a thousand of turn numbers) and ``kind`` there.

    Kind 2 is a turn of its own part, 1 one of the part before, and 0 the
    system turn of a conversation that began in an earlier part.
    """
    part = F.coalesce(F.floor(F.col("turn") / TURNS_PER_TASK), F.lit(LAST))
    turns = conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                                 F.coalesce("text", F.lit("")).alias("text"), part.alias("part"))
    own = F.struct("part", F.lit(2).alias("kind"))
    following = F.struct((F.col("part") + 1).alias("part"), F.lit(1).alias("kind"))
    near_end = F.pmod("turn", F.lit(TURNS_PER_TASK)) >= TURNS_PER_TASK - HISTORY_TURNS
    dealt = turns.withColumn("at", F.explode(F.when(near_end, F.array(own, following)).otherwise(F.array(own))))
    # Only conversations over several parts need their system turn elsewhere.
    parts = (turns.groupBy("conv_id").agg(F.min("turn").alias("first"), F.collect_set("part").alias("parts"))
             .where(F.size("parts") > 1).withColumnRenamed("conv_id", "__conv"))
    system = (turns.where(F.col("role") == "system")
              .join(parts, F.col("conv_id").eqNullSafe(F.col("__conv")) & (F.col("turn") == F.col("first")))
              .withColumn("later", F.explode("parts")).where(F.col("later") > F.col("part"))
              .withColumn("at", F.struct(F.col("later").alias("part"), F.lit(0).alias("kind"))))
    columns = ["conv_id", "turn", "role", "text", F.col("at.part").alias("part"), F.col("at.kind").alias("kind")]
    return dealt.select(*columns).unionByName(system.select(*columns))


def chat_windows(conversations: DataFrame, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """``conv_id, part, window, text, n_repeated, learned``: one row for each window.

    ``part`` and ``window`` put a conversation's windows in order.  The first
    ``n_repeated`` turns of ``text`` are context from earlier windows.
    ``learned`` is the loss mask: (begin, end) of the assistant texts to
    learn, in code points from 0.
    """
    group = Window.partitionBy("conv_id", "part")
    order = group.orderBy("kind", F.asc_nulls_last("turn"), "role", "text")
    turns = _dealt_turns(conversations).withColumn("place", F.row_number().over(order))
    # A conversation's first turn is in the part itself, or was sent along.
    system = (F.col("role") == "system") & (F.col("kind") != 1) & (F.col("place") == 1)
    tokens = F.ceil(F.octet_length("text") / 4) + TURN_TOKENS
    turns = turns.withColumn("tokens", F.when(~system, tokens)).withColumn("system_tokens", F.when(system, tokens))
    context = F.coalesce(F.sum(F.when(F.col("kind") == 1, F.col("tokens"))).over(group), F.lit(0))
    upto = F.sum("tokens").over(order.rowsBetween(Window.unboundedPreceding, 0))
    room = F.lit(budget - history) - F.coalesce(F.max("system_tokens").over(group), F.lit(0))
    turns = (turns.withColumn("start", upto - F.col("tokens") - context)  # below 0 for turns of the part before
             .withColumn("step", F.greatest(F.lit(1), F.floor(room / 2)))
             .withColumn("window", F.when(F.col("kind") == 2, F.floor(F.col("start") / F.col("step")) * 2
                                          + (F.col("tokens") > F.col("step")).cast("long"))))
    opens = F.when(F.coalesce(F.lag("window").over(order) != F.col("window"), F.lit(True)), F.col("window"))
    turns = turns.withColumn("opens", opens).withColumn("windows", F.array_sort(F.collect_set("window").over(group)))
    # Windows that open at most ``history`` tokens after a turn's start repeat it.
    turns = turns.withColumn("repeating", F.collect_list("opens").over(group.orderBy("start").rangeBetween(1, history)))
    is_system = F.col("tokens").isNull()
    alone = F.size("windows") == 0
    targets = (F.when(is_system & alone & (F.col("kind") == 2), F.array(F.lit(0).cast("long")))
               .when(is_system, F.col("windows")).otherwise(F.array_compact(F.array_append("repeating", F.col("window")))))
    new = F.when(is_system, (F.col("kind") == 2) & (alone | (F.col("target") == F.get("windows", F.lit(0))))).otherwise(
        F.col("kind") == 2) & F.coalesce(F.col("window") == F.col("target"), F.lit(True))
    turn = F.struct("place", _role_line(F.col("role")).alias("role"), escaped(F.col("text")).alias("text"), new.alias("new"))
    # Partitioned by conversation and part already, so this needs no further shuffle.
    windows = (turns.withColumn("target", F.explode(targets)).groupBy("conv_id", "part", F.col("target").alias("window"))
               .agg(F.array_sort(F.collect_list(turn)).alias("turns")))
    return windows.select("conv_id", "part", "window",
                          F.array_join(F.transform("turns", _written), "").alias("text"),
                          F.size(F.filter("turns", lambda t: ~t["new"])).alias("n_repeated"), _learned("turns").alias("learned"))


def _head(turn: Column) -> Column:
    return F.concat(F.lit("<turn "), turn["role"], F.lit(">\n"))


def _written(turn: Column) -> Column:
    return F.concat(_head(turn), turn["text"], F.lit(END))


def _learned(turns: str) -> Column:
    """(begin, end) of the new assistant texts in the joined turns."""
    def add(state: Column, turn: Column) -> Column:
        begin = state["at"] + F.length(_head(turn))
        end = begin + F.length(turn["text"])
        spans = F.when(turn["new"] & (turn["role"] == "assistant"), F.array_append(
            state["spans"], F.struct(begin.alias("begin"), end.alias("end")))).otherwise(state["spans"])
        return F.struct((end + len(END)).alias("at"), spans.alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<begin:int,end:int>>").alias("spans"))
    return F.aggregate(turns, start, add, lambda state: state["spans"])


def read_turns(text: Column, n_repeated: Column) -> Column:
    """The new turns of a window as an array of ``(role, text)``."""
    roles, texts = (F.regexp_extract_all(text, F.lit(TURN), F.lit(i)) for i in (1, 2))
    pairs = F.zip_with(roles, texts, lambda role, body: F.struct(_role_of(role).alias("role"), unescaped(body).alias("text")))
    return F.slice(pairs, n_repeated + 1, F.greatest(F.size(roles), F.lit(1)))


def read_learned(text: Column, learned: Column) -> Column:
    """The texts under a window's loss mask."""
    return F.transform(learned, lambda span: unescaped(F.substr(text, span["begin"] + 1, span["end"] - span["begin"])))


def conversation_digests(windows: DataFrame) -> DataFrame:
    """What the windows hold of each conversation, read back from their text.

    ``turns_sha256`` covers role and text of all turns, a line break after
    each; ``loss_sha256`` all texts under the loss mask.
    """
    whole = (windows.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("part", "window", "text", "n_repeated", "learned"))).alias("w"))
             .select("conv_id", F.flatten(F.transform("w", lambda w: read_turns(w["text"], w["n_repeated"]))).alias("turns"),
                     F.array_join(F.flatten(F.transform("w", lambda w: read_learned(w["text"], w["learned"]))), "").alias("loss"),
                     F.aggregate("w", F.lit(0).cast("long"), lambda total, w: total + F.length(w["text"])).alias("formatted_chars")))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return whole.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
                        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")
