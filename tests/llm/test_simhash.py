"""SimHash groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from jobwatch.llm.queries import near_duplicates
from jobwatch.llm.simhash import drop_near_duplicates, link_fingerprints, near_codewords, near_duplicate_groups


def plain_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def plain_groups(prints: dict[int, int], max_bits: int = 3) -> dict[int, int]:
    group = {i: i for i in prints}
    changed = True
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= max_bits]
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


def test_words_a_bit_apart_share_a_codeword():
    rng = np.random.default_rng(1)
    words = rng.integers(0, 1 << 23, 20_000)
    other = words ^ (1 << rng.integers(0, 23, len(words)))
    nearest, near = near_codewords(words)[:, :1], near_codewords(other)
    assert (nearest == near).any(axis=1).all()


def test_every_link_is_found(spark):
    rng = random.Random(2)
    prints = []
    for _ in range(150):
        base = rng.getrandbits(64)
        prints.append(base)
        for bits in (1, 2, 3, 3, 4, 5):
            prints.append(base ^ sum(1 << b for b in rng.sample(range(64), bits)))
    prints = dict(enumerate(dict.fromkeys(prints)))
    signed = [(int(np.array(p, dtype=np.uint64).view(np.int64)), i) for i, p in prints.items()]
    links = link_fingerprints(spark.createDataFrame(signed, "fingerprint long, first long")).collect()
    found = {tuple(sorted(r)) for r in links}
    assert found == {(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 3}


def test_groups_of_documents(spark, data_dir):
    folder = str(data_dir / "odd")
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    prints = {i: plain_fingerprint(t) for i, t in texts.items()}
    expected = plain_groups(prints)
    rows = near_duplicates(spark, folder).collect()
    assert {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in rows} == {
        i: (f"{p:016x}", expected[i]) for i, p in prints.items()}


def test_odd_rows(spark):
    # Texts made up for the test.
    rows = [(5, None), (6, ""), (7, " \t"), (8, "One"), (9, "one"), (9, "one"), (10, "word " * 100_000), (4, "two words")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("component_id", F.lit("extra"))
    got = near_duplicate_groups(docs, 3).collect()
    assert len(got) == 8
    groups = {r["doc_id"]: r["component_id"] for r in got}
    assert groups[5] == groups[6] == groups[7] == 5 and groups[8] == groups[9] == 8 and groups[4] == 4
    kept = drop_near_duplicates(docs, 3)
    assert sorted(r["doc_id"] for r in kept.collect()) == [4, 5, 8, 10] and kept.columns == docs.columns
    assert near_duplicate_groups(docs.limit(0), 3).count() == 0


def test_one_row_of_every_group_is_kept(spark):
    # Texts made up for the test.
    rows = [(None, "stands only here"), (None, "twice without an id"), (None, "twice without an id"), (3, "a repeated row"),
            (3, "a repeated row"), (7, "a repeated row"), (None, "a repeated row"), (8, "one id"), (None, "one id")]
    for partitions in (1, 5):
        kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(partitions), 3).collect()
        assert sorted(map(tuple, kept), key=repr) == [
            (3, "a repeated row"), (8, "one id"), (None, "stands only here"), (None, "twice without an id")]
