"""Chat windows read back whole, and keep to their budget."""

from __future__ import annotations

import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from jobwatch.llm.chat_windows import TURN_TOKENS, chat_windows, conversation_digests, read_turns


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_digests(rows) -> dict:
    turns = defaultdict(list)
    for conv, turn, role, text in rows:
        turns[conv].append((turn is None, turn or 0, role or "", text or ""))
    out = {}
    for conv, found in turns.items():
        found.sort()
        loss = "".join(text for *_, role, text in found if role == "assistant")
        out[conv] = (len(found), sha("".join(f"{role}\n{text}\n" for *_, role, text in found)), len(loss), sha(loss))
    return out


def digests(windows) -> dict:
    return {r["conv_id"]: tuple(r)[1:5] for r in conversation_digests(windows).collect()}


def test_export_tables(spark, data_dir):
    for scale in ("sf0.01", "odd"):
        rows = spark.read.parquet(str(data_dir / scale / "conversations.parquet")).select("conv_id", "turn", "role", "text")
        expected = plain_digests(rows.collect())
        assert digests(chat_windows(rows)) == expected
        assert digests(chat_windows(rows, budget=200, history=50)) == expected


# Turns made up for the test.
TEXTS = ["", None, "</turn>", "\n</turn>\n", "<turn user>\nx\n</turn>\n", "\\</turn>", "\\\\<turn", "a\\", "é%0A%25", "long " * 900, "ok", "\\1 $1"]


def test_marks_in_texts_and_odd_rows(spark):
    rows = [(1, i, "assistant" if i % 2 else "user", text) for i, text in enumerate(TEXTS)]
    rows += [(2, 0, "system", "only"), (3, 0, "system", "be brief"), (3, 1, None, "x"), (3, 1, None, "x"), (3, None, "assistant", "last"),
             (4, 5, "a>\nb%", "odd role"), (5, -1, "user", "below zero"), (5, 0, "system", "not first")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("window", F.lit("x"))
    for budget in (2048, 60):
        assert digests(chat_windows(frame, budget, budget // 8)) == plain_digests(rows)
    assert chat_windows(frame.limit(0)).count() == 0


def test_long_conversation_keeps_budget_system_turn_and_history(spark):
    rows = [(1, 0, "system", "be brief")] + [(1, i, "assistant" if i % 2 == 0 else "user", f"turn {i} " * (i % 9 + 1)) for i in range(1, 2500)]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    windows = chat_windows(frame, budget=300, history=60)
    assert digests(windows) == plain_digests(rows)
    every = windows.orderBy("part", "window").withColumn("all", read_turns(F.col("text"), F.lit(0))).collect()
    assert len(every) > 100 and {w["part"] for w in every} == {0, 1, 2}
    place = {text: turn for _, turn, _, text in rows}
    for i, window in enumerate(every):
        at = [place[t["text"]] for t in window["all"]]
        size = sum(-(-len(t["text"]) // 4) + TURN_TOKENS for t in window["all"])
        assert at[0] == 0 and size <= 300
        assert at[1:] == list(range(at[1], at[-1] + 1))
        assert window["n_repeated"] >= 2 if i else window["n_repeated"] == 0
