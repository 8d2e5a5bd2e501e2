"""Word-level text search over free text and lexeme arrays.

Words are maximal runs of Unicode letters and digits, lower-cased; every
other character separates words.  Matching is by whole word, never by
substring, so ``safety1`` does not match ``safety10``.
"""

from __future__ import annotations

import regex

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[\p{L}\p{Nd}]+"
_WORD = regex.compile(WORD_PATTERN)
_EDGE = r"[\p{L}\p{Nd}]"


def words(c: Column) -> Column:
    """All words of a text column, in order, lower-cased."""
    return F.regexp_extract_all(F.lower(c), F.lit(WORD_PATTERN), 0)


def lexemes(c: Column) -> Column:
    """Distinct words of a text column, sorted: a searchable lexeme array."""
    return F.array_sort(F.array_distinct(words(c)))


def term_words(terms: list[str]) -> list[str]:
    """Turn search terms into distinct words the same way documents are."""
    out: list[str] = []
    for term in terms:
        for w in _WORD.findall(term.lower()):
            if w not in out:
                out.append(w)
    return out


def contains_all_words(text: Column, terms: list[str]) -> Column:
    """True when every word of ``terms`` is a whole word of ``text``.

    Each word is found by a bounded regex over the lower-cased text, which
    stops at the first hit instead of materializing the word list.  Null or
    empty text and an empty term list match nothing.
    """
    wanted = term_words(terms)
    if not wanted:
        return F.lit(False)
    lowered = F.lower(text)
    cond = None
    for w in wanted:
        pattern = f"(?<!{_EDGE}){regex.escape(w)}(?!{_EDGE})"
        hit = lowered.rlike(pattern)
        cond = hit if cond is None else (cond & hit)
    return cond


def holds_all_lexemes(arr: Column, terms: list[str]) -> Column:
    """True when a lexeme array holds every lower-cased term as an element.

    Elements are compared lower-cased; null or empty arrays and an empty
    term list match nothing.
    """
    wanted = []
    for t in terms:
        if t.lower() not in wanted:
            wanted.append(t.lower())
    if not wanted:
        return F.lit(False)
    lowered = F.transform(arr, lambda x: F.lower(x))
    cond = None
    for w in wanted:
        hit = F.array_contains(lowered, F.lit(w))
        cond = hit if cond is None else (cond & hit)
    return F.coalesce(cond, F.lit(False))


# A brace list of double-quoted items: {"January", "March"}
BRACE_LIST_RE = r'^\{"[^"]*"(, *"[^"]*")*\}\z'
# The same with spaces anywhere between the signs: { "January" , "March" }
SPACED_BRACE_LIST_RE = r'^ *\{ *"[^"]*"( *, *"[^"]*")* *\} *\z'


def brace_list_items(c: Column, spaced: bool = False) -> Column:
    """Items of a ``{"a", "b"}`` text as a string array; null if malformed.

    ``spaced`` also takes array literals with spaces around braces and commas.
    """
    return F.when(c.rlike(SPACED_BRACE_LIST_RE if spaced else BRACE_LIST_RE),
                  F.regexp_extract_all(c, F.lit(r'"([^"]*)"'), 1))


# ------------------------------------------------------------------ english

def stem_terms(terms: list[str]) -> list[str]:
    """Search terms as English lexemes: words, stop words dropped, stemmed."""
    from labledger.functions.stemming import ENGLISH_STOP_WORDS, porter_stem
    out: list[str] = []
    for w in term_words(terms):
        if w not in ENGLISH_STOP_WORDS and porter_stem(w) not in out:
            out.append(porter_stem(w))
    return out


def _stem_udf():
    from labledger.functions.stem_udf import stem_words
    return stem_words


def english_lexemes(df, text_col: str, key_cols: list[str], out_col: str = "lexemes"):
    """Add sorted distinct English lexemes of ``text_col`` to every row.

    Words are split out on the JVM, stop words dropped, and only the distinct
    vocabulary goes through Python (a vectorized pandas UDF) to be stemmed;
    the stems are joined back and regrouped per row.  ``key_cols`` must
    identify a row.  A null text gives null lexemes.
    """
    from labledger.functions.stemming import ENGLISH_STOP_WORDS
    tokens = (df.select(*key_cols, F.explode(words(F.col(text_col))).alias("_word"))
              .where(~F.col("_word").isin(*ENGLISH_STOP_WORDS)))
    vocabulary = tokens.select("_word").distinct()
    stems = vocabulary.select("_word", _stem_udf()("_word").alias("_stem"))
    per_row = (tokens.join(stems, "_word", "inner").groupBy(*key_cols)
               .agg(F.array_sort(F.collect_set("_stem")).alias("_lex")))
    out = df.join(per_row, key_cols, "left")
    lex = (F.when(F.col(text_col).isNull(), F.lit(None).cast("array<string>"))
            .otherwise(F.coalesce(F.col("_lex"), F.array().cast("array<string>"))))
    return out.withColumn(out_col, lex).drop("_lex")
