"""Document quality rules, evaluated cheapest rejection first.

Base counts and the base rule are worked out for every document.  The
other rules form a cascade: each is timed and counted on a sample, and
they are ordered by documents rejected per second of work.  A document
leaves the cascade at the first rule it fails, so the dear rules see only
what the others let pass.  The order changes the cost, never the verdict.

A word is a run of characters other than ``\\x20`` and ``\\x09-\\x0D``.
NULL and empty texts have no words, all counts 0, and fail the base rule.
Everything is a column expression; repeated rows are judged alike.
"""

from __future__ import annotations

import time
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobwatch.session import checkpointed

WORD = r"[^\x20\x09-\x0D]+"
SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
# Documents (about) on which rules are timed, and how often each one is.
SAMPLE_ROWS = 2_000
TIMINGS = 3


def default_rules() -> dict[str, Column]:
    """Rejections for markup debris, shouting, lists and repeated lines."""
    letters = F.regexp_count("text", F.lit(r"\p{L}"))
    return {
        "many_symbols": F.col("n_symbols") * 10 > F.col("n_words"),
        "odd_word_length": ~(F.col("word_chars") / F.col("n_words")).between(2, 20),
        "repeated_lines": F.col("n_dup_lines") * 2 > F.size(F.split("text", "\n")),
        "mostly_capitals": F.regexp_count("text", F.lit(r"\p{Lu}")) * 2 > letters,
        "few_letters": letters * 2 < F.col("word_chars"),
        "exclamations": F.regexp_count("text", F.lit(r"[!?]{2,}")) * 5 > F.col("n_words"),
    }


def _without(text: Column, characters: str) -> Column:
    return F.length(F.translate(text, characters, ""))


def base_counts(docs: DataFrame) -> DataFrame:
    """Add ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words``.

    Three-word windows are compared by 64-bit hash within their document.
    The steps are separate projections because a lambda that refers to a
    column reads it, while one that refers to an expression works it out
    again for each element.
    """
    lines = F.filter(F.split("text", "\n"), lambda x: F.length(F.btrim(x, F.lit(SPACES))) > 0)
    counted = (docs.withColumn("text", F.coalesce("text", F.lit("")))
               .withColumn("q_words", F.regexp_extract_all("text", F.lit(WORD), F.lit(0)))
               .withColumn("q_lines", lines)
               .withColumns({
                   "n_words": F.size("q_words").cast("long"),
                   "word_chars": _without(F.col("text"), SPACES).cast("long"),
                   "n_symbols": (F.length("text") - _without(F.col("text"), SYMBOLS)).cast("long"),
                   "n_dup_lines": (F.size("q_lines") - F.size(F.array_distinct("q_lines"))).cast("long"),
                   "q_windows": F.transform("q_words", lambda w, i: F.struct(
                       F.xxhash64(w, F.get("q_words", i + 1), F.get("q_words", i + 2)).alias("h"), i.alias("i")))}))
    # Sorted by hash, equal windows are neighbours.
    counted = counted.withColumn("q_windows", F.sort_array(F.slice("q_windows", 1, F.greatest(F.size("q_words") - 2, F.lit(0)))))
    twice = F.filter("q_windows", lambda w, i: F.coalesce(w["h"] == F.get("q_windows", i + 1)["h"], F.lit(False))
                     | F.coalesce(w["h"] == F.get("q_windows", i - 1)["h"], F.lit(False)))
    counted = counted.withColumn("q_at", F.sort_array(F.transform(twice, lambda w: w["i"])))
    # Each window adds the words up to the next repeated window, three at most.
    added = F.transform("q_at", lambda at, i: F.least(F.lit(3), F.coalesce(F.get("q_at", i + 1) - at, F.lit(3))))
    counts = [F.col(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines")]
    repeated = F.aggregate(added, F.lit(0).cast("long"), lambda total, n: total + n).alias("n_repeat_words")
    # A filter on generated columns stays above them; one on computed columns would work them out again below.
    return counted.select(*docs.columns, F.inline(F.array(F.struct(*counts, repeated))))


def base_failed() -> Column:
    """Too short, or mostly made of repeated three-word windows."""
    return (F.col("n_words") < 50) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 50)


def order_rules(sample: DataFrame, rules: Mapping[str, Column]) -> list[str]:
    """Names of ``rules`` by rejected documents per second, best first.

    ``sample`` has the base counts.  It is stored before it is filtered:
    a filter moved below the counts would work them out again for each
    mention.
    """
    sample = checkpointed(sample).where(~base_failed())

    def measure(rule: Column) -> tuple[float, int]:
        """Least seconds of some runs, and the documents rejected."""
        seconds = []
        for _ in range(TIMINGS):
            start = time.perf_counter()
            hits = sample.agg(F.count_if(rule)).first()[0]
            seconds.append(time.perf_counter() - start)
        return min(seconds), hits

    measure(F.lit(True))
    idle = measure(F.lit(True))[0]
    found = {name: measure(rule) for name, rule in rules.items()}
    return sorted(rules, key=lambda name: -found[name][1] / max(found[name][0] - idle, 1e-3))


def judge_documents(docs: DataFrame, rules: Mapping[str, Column] | None = None) -> DataFrame:
    """``doc_id``, the base counts, ``base_failed`` and ``kept`` of every document."""
    rules = rules or default_rules()
    docs = docs.select("doc_id", "text")
    share = min(1.0, SAMPLE_ROWS / max(docs.count(), 1))
    kept = F.when(base_failed(), False)
    for name in order_rules(base_counts(docs.sample(share, seed=1)), rules):
        kept = kept.when(rules[name], False)
    return base_counts(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                          base_failed().alias("base_failed"), kept.otherwise(True).alias("kept"))
