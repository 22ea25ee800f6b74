"""Templates fit their messages, keep enough of them, and are few."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from jobwatch.operators.templates import VARIABLE, learn_templates, message_templates
from jobwatch.sources.readers import read_table


def check(pairs: list[tuple[str, str]]) -> None:
    for message, template in pairs:
        words, kept = message.split(), template.split(" ") if template else []
        assert len(words) == len(kept)
        assert all(k in (w, VARIABLE) for w, k in zip(words, kept, strict=True))
        assert 2 * sum(len(w) for w, k in zip(words, kept, strict=True) if k == w) >= sum(map(len, words))
    assert len({t for _, t in pairs}) <= max(100, len({m for m, _ in pairs}) / 10)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_exported_messages(spark, data_dir, scale):
    history = read_table(spark, str(data_dir / scale), "job_history")
    failed = history.where("run_status = 0 AND message IS NOT NULL").select("instance_id", "message").distinct()
    rows = message_templates(history).join(failed, "instance_id").collect()
    assert len(rows) == failed.count()
    check([(r["message"], r["template"]) for r in rows])


def test_words_that_vary_are_learned(spark):
    # Messages made up for the test: three problems on many servers, at any hour.
    problems = ["disk full while writing the nightly backup file", "login failed for the reporting service account today",
                "deadlock victim chosen while updating the order table"]
    messages = [f"server {i % 40} at {i}:00 says {problems[i % 3]}" for i in range(300)]
    frame = spark.createDataFrame([(str(i), m) for i, m in enumerate([*messages, "", "  \n", "alone", "two words"])], "key string, message string")
    got = {r["key"]: r["template"] for r in learn_templates(frame).collect()}
    assert {got[str(i)] for i in range(300)} == {f"server {VARIABLE} at {VARIABLE} says {p}" for p in problems}
    assert [got[str(i)] for i in range(300, 304)] == ["", "", "alone", "two words"]
    assert learn_templates(frame.where(F.lit(False))).count() == 0
