"""Personal data in texts: fixed forms, and identifiers found by their context.

Fixed forms (email and IP addresses, card and phone numbers) are seeds.  The
words around a seed become patterns: after "call me at" come phone numbers.
Patterns and the values they introduce form a graph that is scored in rounds:
a pattern is as good as the share of its own occurrences that have known
identifiers, a value is as good as its best pattern.  Good patterns then mark
values that match no fixed form, but could be of the pattern's kind: numbers,
and addresses that are written out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labledger.session import materialize

KINDS = ("email", "ip", "card", "phone")

#: The forms to look for.  Matches start where a run of the form's characters starts, or right
#: after another match, so that no text is read more than a few times.
FORMS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){15,18}(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Text without this can't hold the form.
NEEDS = {"email": "@", "ip": ".", "phone": "+"}
_AT = r"(?:\x20?[\[({]\x20?(?:at|@)\x20?[\])}]\x20?|\x20at\x20|\x20?@\x20?)"
_DOT = r"(?:\x20?[\[({]\x20?(?:dot|\.)\x20?[\])}]\x20?|\x20dot\x20|\.)"
_BYTE = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(?![0-9])"
#: What a pattern may mark: addresses with their signs written out or set apart, IP addresses in
#: longer forms, and groups of digits with the usual signs between them.
CANDIDATES = {
    "written": r"(?i)(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++" + _AT + r"[A-Za-z0-9-]++(?:" + _DOT + r"[A-Za-z0-9-]++)++",
    "host": r"(?i)(?<![A-Za-z0-9:.])(?:" + _BYTE + r"(?:(?:-|" + _DOT + r")" + _BYTE + r"){3}"
            r"|(?:[0-9a-f]{1,4}:){7}[0-9a-f]{1,4}|(?:[0-9a-f]{1,4}:){1,6}(?::[0-9a-f]{1,4}){1,6})(?![A-Za-z0-9:])",
    "number": r"(?<![A-Za-z0-9])[0-9(][0-9()./-]*+(?:\x20[0-9(][0-9()./-]*+)*+",
}
NUMBER_DIGITS = (6, 19)

#: A pattern needs so many different values, and this share of its occurrences, to count.
SUPPORT, CONFIDENCE = 3, 0.5
ROUNDS = 3
#: Most words of a pattern on one side of the value; a pattern of both sides has ``AROUND`` on each.
WORDS, AROUND = 3, 2
#: Characters before and after a value in which its pattern words are looked for.
REACH = 64

_SPACE = r"[\x20\x09-\x0D]+"
#: Stands for the value in a pattern; no word holds it.
_VALUE = "\n"
_SPANS = "array<struct<start:int,end:int,value:string,before:string,after:string>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    back = F.reverse(_digits(value))

    def add(total: Column, i: Column) -> Column:
        digit = F.substr(back, i, F.lit(1)).cast("int")
        twice = digit * 2
        return total + F.when(i % 2 == 1, digit).when(twice > 9, twice - 9).otherwise(twice)

    return F.aggregate(F.sequence(F.lit(1), F.length(back)), F.lit(0), add) % 10 == 0


#: Kinds that a candidate could be of.
FITS = {
    "written": lambda v: F.array(F.lit("email")),
    "host": lambda v: F.array(F.lit("ip")),
    "number": lambda v: F.array_compact(F.array(F.when(F.length(_digits(v)) >= 12, "card"),
                                                F.when(F.length(_digits(v)) <= 15, "phone"))),
}

VALID = {
    "email": lambda v: F.lit(True),
    "ip": lambda v: v.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|\z)){4}\z"),
    "card": _luhn,
    "phone": lambda v: F.length(_digits(v)).between(8, 15),
}


def _cues(before: Column, after: Column) -> Column:
    """The patterns a value stands in, lower-cased.  Words cut off by ``REACH`` or joined to the value's end are left out."""
    left, right = F.split(F.lower(before), _SPACE), F.split(F.lower(after), _SPACE)
    left = F.array_remove(F.slice(left, F.when(F.length(before) < REACH, 1).otherwise(2), F.size(left)), "")
    right = F.array_remove(F.slice(right, F.lit(2), F.greatest(
        F.size(right) - F.when(F.length(after) < REACH, 1).otherwise(2), F.lit(0))), "")

    def last(n: int) -> Column:
        return F.when(F.size(left) >= n, F.array_join(F.slice(left, -n, n), " "))

    def first(n: int) -> Column:
        return F.when(F.size(right) >= n, F.array_join(F.slice(right, 1, n), " "))

    value = F.lit(_VALUE)
    return F.array_compact(F.array(*[F.concat(last(n), value) for n in range(1, WORDS + 1)],
                                   *[F.concat(value, first(n)) for n in range(1, WORDS + 1)],
                                   F.concat(last(AROUND), value, first(AROUND))))


def _places(text: Column, found: Column, pattern: str) -> Column:
    """Where the found values lie, in characters from 0: what lies between them is split out by the same pattern."""
    gaps = F.split(text, pattern, -1)
    sides = F.zip_with(F.slice(gaps, F.lit(1), F.size(found)), F.slice(gaps, F.lit(2), F.size(found)),
                       lambda g, h: F.struct(F.length(g).alias("gap"), F.substring(g, -REACH, REACH).alias("before"),
                                             F.substring(h, 1, REACH).alias("after")))
    steps = F.zip_with(sides, found, lambda g, v: F.struct(
        g["gap"].alias("gap"), F.length(v).alias("size"), v.alias("value"), g["before"].alias("before"),
        g["after"].alias("after")))
    empty = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))

    def add(state: Column, x: Column) -> Column:
        start = state["at"] + x["gap"]
        end = start + x["size"]
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(F.struct(
            start.alias("start"), end.alias("end"), x["value"].alias("value"), x["before"].alias("before"),
            x["after"].alias("after")))).alias("spans"))

    return F.when(F.size(found) > 0, F.aggregate(steps, empty, add, lambda s: s["spans"])) \
        .otherwise(F.array().cast(_SPANS))


def fixed_forms(texts: DataFrame) -> DataFrame:
    """``row, id`` with an array of spans for each kind and for each of ``CANDIDATES``."""
    text, none = F.col("text"), F.array().cast("array<string>")
    patterns = {**FORMS, **CANDIDATES}
    found = texts.withColumns({
        f"found_{k}": F.when(F.contains(text, F.lit(NEEDS[k])), F.regexp_extract_all(text, F.lit(p), F.lit(0)))
        .otherwise(none) if k in NEEDS else F.regexp_extract_all(text, F.lit(p), F.lit(0)) for k, p in patterns.items()})
    placed = found.select("row", "id", *[_places(text, F.col(f"found_{k}"), p).alias(k) for k, p in patterns.items()])
    placed = placed.withColumns({k: F.filter(k, lambda s: VALID[k](s["value"])) for k in KINDS})
    known = F.concat(*KINDS)
    free = {k: F.filter(k, lambda n: ~F.exists(known, lambda s: (s["start"] < n["end"]) & (n["start"] < s["end"])))
            for k in CANDIDATES}
    return placed.withColumns(free).withColumn(
        "number", F.filter("number", lambda n: F.length(_digits(n["value"])).between(*NUMBER_DIGITS)))


def count_phrases(texts: DataFrame, phrases: DataFrame) -> DataFrame:
    """``phrase, seen``: how often each of the phrases, of up to ``WORDS`` words, occurs in the texts."""
    words = texts.select(F.array_remove(F.split(F.lower("text"), _SPACE), "").alias("w"))
    rows = words.select(F.explode(F.arrays_zip(*[
        F.slice("w", F.lit(n + 1), F.size("w")).alias(f"w{n}") for n in range(WORDS)])).alias("run"))
    runs = [F.col("run")[f"w{n}"] for n in range(WORDS)]
    spaced = [F.concat(*[x for w in runs[:n + 1] for x in (F.lit(" "), w)][1:]) for n in range(WORDS)]
    return (rows.select(F.explode(F.array(*spaced)).alias("phrase")).join(phrases, "phrase", "left_semi")
            .groupBy("phrase").agg(F.count(F.lit(1)).alias("seen")))


def _rounds(graph: DataFrame, seeds: DataFrame, purpose: str) -> DataFrame:
    """``cue, kind, confidence`` of good patterns, scored in turns with the values they introduce."""
    scores = seeds
    for _ in range(ROUNDS):
        patterns = materialize(
            graph.drop("kind").join(scores, "value").groupBy("cue", "kind")
            .agg(F.count_distinct("value").alias("support"),
                 (F.sum(F.col("n") * F.col("score")) / F.max("seen")).alias("confidence"))
            .where((F.col("support") >= SUPPORT) & (F.col("confidence") >= CONFIDENCE)), purpose)
        found = (graph.where("kind is null").drop("kind").join(patterns, "cue").where(F.array_contains("fits", F.col("kind")))
                 .groupBy("value", "kind").agg(F.least(F.max("confidence"), F.lit(1.0)).alias("score")))
        scores = seeds.unionByName(found)
    return patterns.select("cue", "kind", F.least("confidence", F.lit(1.0)).alias("confidence"))


def score_patterns(mentions: DataFrame, texts: DataFrame) -> DataFrame:
    """``cue, kind, confidence`` of the patterns that introduce identifiers.

    ``mentions`` has ``cue``, ``value``, ``kind`` (null if unexplained) and
    ``fits`` (kinds an unexplained value could be of) for every value and pattern.
    A pattern of one side occurs wherever its words do, one of both sides where a
    value lies between them.  Patterns that could mark nothing aren't scored.

    A pattern occurs at least as often as it stands by a value.  Scores that take
    this for all its occurrences are never too low, so only the words of
    patterns that are good by them need to be counted in the texts.
    """
    pairs = materialize(mentions.groupBy("cue", "value", "kind", "fits").agg(F.count(F.lit(1)).alias("n")), "pattern-values")
    able = pairs.groupBy("cue").agg(F.count_distinct("value").alias("support"), F.sum("n").alias("seen"),
                                    F.max(F.col("kind").isNull()).alias("open")) \
        .where((F.col("support") >= SUPPORT) & F.col("open")).select("cue", "seen")
    seeds = pairs.where("kind is not null").select("value", "kind", F.lit(1.0).alias("score")).distinct()
    graph = materialize(pairs.join(able, "cue"), "pattern-graph")
    hopeful = _rounds(graph, seeds, "hopeful-patterns").select("cue").distinct()
    graph = materialize(graph.join(hopeful, "cue", "left_semi"), "pattern-graph")
    one_sided = F.startswith("cue", F.lit(_VALUE)) | F.endswith("cue", F.lit(_VALUE))
    phrases = hopeful.where(one_sided).select("cue", F.translate("cue", _VALUE, "").alias("phrase"))
    counts = count_phrases(texts, phrases.select("phrase").distinct())
    seen = phrases.join(counts, "phrase").select("cue", F.col("seen").alias("in_texts"))
    counted = graph.join(seen, "cue", "left").withColumn("seen", F.coalesce("in_texts", "seen")).drop("in_texts")
    return _rounds(materialize(counted, "counted-patterns"), seeds, "patterns")


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, spans, found`` for every row of ``docs``.

    Both are arrays of ``kind``, ``start`` and ``end`` (characters from 0, end
    exclusive), sorted by kind as in ``KINDS`` and by start.  ``spans`` holds
    the fixed forms, ``found`` what patterns add outside of them.  Matches
    of one kind don't overlap either, and one that fails its kind's test is
    dropped as it is.  A null or empty text has no spans.  Rows are told apart
    even if ids repeat or are null.  Other columns are ignored.

    Texts are read twice and never shuffled: for their spans, and for how often
    the patterns' words occur, summed map-side.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    rows = materialize(fixed_forms(texts.withColumn("row", F.monotonically_increasing_id())), "identifiers")
    mentions = None
    for kind in (*KINDS, *CANDIDATES):
        fits = FITS[kind](F.col("s.value")) if kind in FITS else F.lit(None)
        part = rows.select("row", F.explode(kind).alias("s")).select(
            "row", "s.start", "s.end", "s.value", F.explode(_cues(F.col("s.before"), F.col("s.after"))).alias("cue"),
            F.lit(None if kind in FITS else kind).cast("string").alias("kind"), fits.cast("array<string>").alias("fits"))
        mentions = part if mentions is None else mentions.unionByName(part)
    patterns = score_patterns(mentions.select("cue", "value", "kind", "fits"), texts)
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    added = (mentions.where("kind is null").drop("kind").join(patterns, "cue").where(F.array_contains("fits", F.col("kind")))
             .groupBy("row", "start", "end").agg(F.max_by("kind", F.struct("confidence", -order)).alias("kind"))
             .groupBy("row").agg(F.array_sort(F.collect_list(F.struct(order.alias("order"), "start", "end", "kind")))
                                 .alias("added")))
    plain = "array<struct<kind:string,start:int,end:int>>"
    spans = F.concat(*[F.transform(k, lambda s: F.struct(F.lit(k).alias("kind"), s["start"].alias("start"),
                                                              s["end"].alias("end"))) for k in KINDS])
    return rows.join(added, "row", "left").select(
        "id", spans.cast(plain).alias("spans"),
        F.coalesce(F.transform("added", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"),
                                                           s["end"].alias("end"))), F.array()).cast(plain).alias("found"))
