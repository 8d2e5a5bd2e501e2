"""Column helpers on odd values: parsing, names, words, brace lists, identities."""

import datetime as dt

from pyspark.sql import functions as F

from labledger.functions.columns import full_name, parse_date, parse_int, parse_long
from labledger.functions.text import (
    brace_list_items, contains_all_words, holds_all_lexemes, lexemes, term_words,
)
from labledger.operators.identity import assign_identity
from labledger.plans.queues import pass_cutoff


def one_col(spark, values, name="v"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def test_parse_date_forms(spark):
    cases = {
        "2026-01-05": dt.date(2026, 1, 5), " 2026-01-05 ": dt.date(2026, 1, 5),
        "1/5/2026": dt.date(2026, 1, 5), "01/05/2026": dt.date(2026, 1, 5),
        "2026-1-5": None, "2026-02-30": None, "2/30/2026": None, "13/1/2026": None,
        "yesterday": None, "": None, "   ": None, None: None, "2024-02-29": dt.date(2024, 2, 29),
    }
    rows = one_col(spark, list(cases)).select("v", parse_date("v").alias("d")).collect()
    assert {r.v: r.d for r in rows} == cases


def test_parse_numbers(spark):
    cases = {"12": 12, " +3 ": 3, "-1": -1, "1.5": None, "three": None, "": None, None: None,
             "99999999999": None}
    rows = one_col(spark, list(cases)).select("v", parse_int("v").alias("i")).collect()
    assert {r.v: r.i for r in rows} == cases
    big = one_col(spark, ["99999999999"]).select(parse_long("v").alias("l")).first().l
    assert big == 99999999999


def test_full_name_keeps_spaces_and_nulls(spark):
    df = spark.createDataFrame([("Ada ", "Vantor"), (None, "X"), ("Zoë", "Ünal")],
                               "a string, b string")
    assert [r.n for r in df.select(full_name("a", "b").alias("n")).collect()] == [
        "Ada  Vantor", None, "Zoë Ünal"]


def test_words_and_terms(spark):
    # Made-up incident summaries for the test.
    texts = ["Freezer door leaking; freezer alarm.", "Freezers were leaking", "LEAKING freezer!",
             None, "", "freezer-leaking"]
    df = one_col(spark, texts).select("v", contains_all_words(F.col("v"), ["Freezer", "leaking"])
                                      .alias("hit"))
    got = {r.v: r.hit for r in df.collect()}
    assert got["Freezer door leaking; freezer alarm."] is True
    assert got["Freezers were leaking"] is False
    assert got["LEAKING freezer!"] is True
    assert got["freezer-leaking"] is True
    assert not got[""] and not got[None]
    assert term_words(["Freezer,", "LEAKING", "freezer"]) == ["freezer", "leaking"]
    none = one_col(spark, ["anything"]).select(contains_all_words(F.col("v"), []).alias("h"))
    assert none.first().h is False
    lex = one_col(spark, ["Safety2 safety1 HazardousMaterials safety1"]).select(
        lexemes(F.col("v")).alias("l")).first().l
    assert lex == ["hazardousmaterials", "safety1", "safety2"]


def test_lexeme_arrays_match_whole_elements(spark):
    df = spark.createDataFrame([(["safety10", "hazardousmaterials"],), (["safety1", "HazardousMaterials"],),
                                (None,), ([],), (["safety1", None, "hazardousmaterials"],)],
                               "a array<string>")
    hits = [r.h for r in df.select(holds_all_lexemes(F.col("a"), ["HazardousMaterials", "Safety1"])
                                   .alias("h")).collect()]
    assert hits == [False, True, False, False, True]


def test_brace_lists(spark):
    cases = {'{"January", "March"}': ["January", "March"], '{"June"}': ["June"],
             '{"a","b"}': ["a", "b"], "January, March": None, "": None, None: None,
             '{"x", y}': None, '{"June"}\n': None, '{"June" }': None}
    rows = one_col(spark, list(cases)).select("v", brace_list_items(F.col("v")).alias("i")).collect()
    assert {r.v: r.i for r in rows} == cases


def test_spaced_brace_lists(spark):
    cases = {'{"January", "March" }': ["January", "March"], ' { "a" , "b"} ': ["a", "b"],
             '{"June"}': ["June"], '{"June"}\n': None, '{"x", y }': None, None: None}
    rows = one_col(spark, list(cases)).select("v", brace_list_items(F.col("v"), spaced=True).alias("i")).collect()
    assert {r.v: r.i for r in rows} == cases


def test_pass_cutoff_midnight_rule():
    assert pass_cutoff(dt.datetime(2026, 7, 1, 12)) == dt.date(2025, 7, 2)
    assert pass_cutoff(dt.datetime(2026, 7, 1, 0)) == dt.date(2025, 7, 1)
    assert pass_cutoff(dt.date(2024, 2, 29)) == dt.date(2023, 2, 28)


def test_identity_is_dense_and_ordered(spark):
    # A hot group of equal keys plus distinct keys, over several partitions.
    rows = [(5,)] * 500 + [(i,) for i in range(100)] + [(None,)] * 3
    df = spark.createDataFrame(rows, "k long").repartition(7)
    out = assign_identity(df, "id", ["k"], start=10, partitions=6).collect()
    assert sorted(r.id for r in out) == list(range(10, 10 + len(rows)))
    by_id = sorted(out, key=lambda r: r.id)
    keys = [r.k for r in by_id]
    assert keys[:3] == [None] * 3 and keys[3:] == sorted(keys[3:])


def test_utc_date_ignores_session_zone(spark):
    from labledger.functions.columns import utc_date
    df = spark.createDataFrame([(dt.datetime(2026, 3, 1, 23, 30),)], "ts timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        assert df.select(utc_date("ts").alias("d")).first().d == dt.date(2026, 3, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_porter_stems():
    from labledger.functions.stemming import porter_stem
    examples = {"caresses": "caress", "ponies": "poni", "agreed": "agre", "motoring": "motor",
                "hopping": "hop", "filing": "file", "happy": "happi", "relational": "relat",
                "hopefulness": "hope", "adjustment": "adjust", "effective": "effect",
                "controll": "control", "leaking": "leak", "generalizations": "gener", "ox": "ox"}
    assert {w: porter_stem(w) for w in examples} == examples


def test_english_search_matches_stems(spark):
    from labledger.plans import lookups
    from labledger.schemas import SCHEMAS
    # Made-up incident summaries for the test.
    rows = [(1, 5, dt.date(2026, 1, 1), dt.date(2026, 1, 1), 1, "spill", "The freezers were leaking.",
             None, "open", dt.date(2026, 1, 2), None),
            (2, 5, dt.date(2026, 1, 1), dt.date(2026, 1, 1), 1, "spill", "Freezer door open",
             None, "open", dt.date(2026, 1, 2), None),
            (3, 5, dt.date(2026, 1, 1), dt.date(2026, 1, 1), 1, "spill", None,
             None, "open", dt.date(2026, 1, 2), None)]
    t = {"incident": spark.createDataFrame(rows, SCHEMAS["incident"])}
    found = lambda terms, cfg: sorted(r.incidentid for r in
                                      lookups.incident_summary_search(t, terms, cfg).collect())
    assert found(["freezer", "leaks"], "english") == [1]
    assert found(["the", "freezer"], "english") == [1, 2]
    assert found(["freezer", "leaks"], "simple") == []
    assert found([], "english") == []


def test_stemmed_search_equals_brute_force(spark):
    import os

    import pyarrow.parquet as pq
    import regex

    from labledger import jobs
    from labledger.functions.stemming import ENGLISH_STOP_WORDS, porter_stem
    from tests.conftest import sf_dir

    root = sf_dir("sf0.01")
    table = pq.read_table(os.path.join(root, "incident.parquet"),
                          columns=["incidentid", "incidentsummary"]).to_pylist()
    wanted = {porter_stem(w) for w in ["freezers", "leaks"]}
    expected = set()
    for row in table:
        text = row["incidentsummary"]
        if text is None:
            continue
        stems = {porter_stem(w) for w in regex.findall(r"[\p{L}\p{Nd}]+", text.lower())
                 if w not in ENGLISH_STOP_WORDS}
        if wanted <= stems:
            expected.add(row["incidentid"])
    got = {r.incidentid for r in jobs.incident_summary_search_stemmed(spark, root).collect()}
    assert got == expected and expected
