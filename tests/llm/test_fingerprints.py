"""Fingerprints against the sets of paragraphs themselves."""

import random
import re

from pyspark.sql import functions as F

from labledger.llm import fingerprints


def paragraphs(text):
    text = text or ""
    return set(re.findall(r"[^\n]{1,16}\n?|\n", text[:128]) + re.findall(r"[^\n]{1,400}\n?|\n", text[128:]))


def test_recovers_all_differences(spark):
    """Null, empty, equal, slightly and wholly different texts, repeated lines, and a very long one."""
    draw = random.Random(5)
    rows = [(None, ""), ("", None), ("\n", "\n\n"), ("é ß", "é ß"), ("a\n" * 300, "a\n" * 200), ("x" * 90_000, "y" * 70_000)]
    for n in [1, 3, 8, 20, 60, 400, 3000]:
        for changed in {0, 1, 4, n // 2, n}:
            old = [f"line {draw.random()}\n" * draw.choice([1, 2]) for _ in range(n)]
            rows.append(("".join(old), "".join(old[changed:] + [f"new {draw.random()}\n" for _ in range(changed)])))
    texts = spark.createDataFrame(rows, "a string, b string").repartition(4)
    made = texts.select("a", "b", *[fingerprints.fingerprint(F.col(c)).alias(f"{c}_made") for c in "ab"])
    got = made.select(
        "a", "b", fingerprints.differences(F.col("a_made"), F.col("b_made")).alias("found"),
        fingerprints.likeness(F.col("a_made"), F.array("b_made", "a_made")).alias("near"),
        F.col("a_made.keys").alias("a_keys"), F.col("b_made.keys").alias("b_keys"),
        *[fingerprints.as_string(F.col(f"{c}_made")).alias(f"{c}_text") for c in "ab"]).collect()
    assert len(got) == len(rows)
    for r in got:
        a, b = paragraphs(r.a), paragraphs(r.b)
        assert {(x.n, x.key) for x in r.found} \
            == {(1, k) for k in set(r.a_keys) - set(r.b_keys)} | {(-1, k) for k in set(r.b_keys) - set(r.a_keys)}
        assert (len(r.a_keys), len(r.b_keys), len(r.found)) == (len(a), len(b), len(a ^ b))
        assert r.near[1] == 1 and abs(r.near[0] - (1 - len(a ^ b) / (len(a) + len(b)) if a or b else 1)) < 1e-9
        assert (r.a_text == r.b_text) == (a == b)
