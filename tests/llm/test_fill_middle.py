"""Texts rearranged for filling in the middle, against a plain version on characters."""

import hashlib
import re

import numpy as np
import pyarrow as pa
import pytest

from labledger.llm import fill_middle, queries, words
from tests.conftest import sf_dir

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
TEXTS = [None, "", " ", " \n\t ", "one", " one", "one ", "é ß  İ\n'll don't   x", "a <P> b", "x <", "S> y", "< < <", ">",
         "<S", "P> <", "word " * 300, "ab" * (words.CHUNK // 2 + 9) + " tail  end", "the end " * 200_000]


def plain_version(key, text, seed=42, rate=50, suffix_first=80):
    text = text or ""
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
    units = UNIT.findall(text)
    n = len(units)
    if not text or any(m in text for m in fill_middle.MARKS) or h[2] % 100 >= rate:
        return n, "plain", None, None, text
    low, high = sorted([h[0] % (n + 1), h[1] % (n + 1)])
    prefix, middle, suffix = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
    if h[3] % 100 < suffix_first:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("suffix_first", [0, 80, 100])
def test_rearranges_and_restores(spark, suffix_first):
    rows = [(i, x, "kept", "gone") for i, x in enumerate(TEXTS * 3)] + [(None, "no id at all", "kept", "gone")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string, fim_form string").repartition(3)
    done = fill_middle.fill_in_middle(docs, rate=90, suffix_first=suffix_first)
    done = done.withColumn("restored", fill_middle.restore_text(done["fim_output"], done["fim_form"]))
    got = done.collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r.fim_units, r.fim_form, r.fim_prefix_chars, r.fim_middle_chars, r.fim_output) \
            == plain_version(r.doc_id, r.text, rate=90, suffix_first=suffix_first)
        assert (r.restored, r.output) == (r.text or "", "kept")


def test_marks_that_cannot_be_told_apart_are_refused():
    for marks in [("<P>", "<S>", "<S>>"), ("aa", "b", "c"), ("", "b", "c")]:
        with pytest.raises(ValueError):
            fill_middle._check_marks(marks)


def test_pieces_meeting_at_text_borders_are_no_marks():
    """One text ends where a mark would begin and the next one goes on with it."""
    marks = fill_middle._check_marks(fill_middle.MARKS)
    texts = pa.array(["a <", "P> b", "<", "S> <M", ">"])
    done = fill_middle._arrange(texts, np.array(["psm", "spm", "psm", "plain", "spm"]), np.array([[1, 2]] * 5), marks)
    back = fill_middle._restore(done.field("output"), np.array(["psm", "spm", "psm", "plain", "spm"]), marks)
    assert back.to_pylist() == texts.to_pylist()


def test_documents_and_empty_table(spark):
    root = sf_dir("sf0.001")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    got = queries.middles_filled_in(spark, root).collect()
    assert {r.doc_id for r in got} == set(texts)
    for r in got:
        n, form, prefix, middle, output = plain_version(r.doc_id, texts[r.doc_id])
        assert tuple(r)[1:] == (n, form, prefix, middle, hashlib.sha256(output.encode()).hexdigest(),
                                hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest())
    nothing = spark.createDataFrame([], "doc_id long, text string")
    assert fill_middle.fill_in_middle(nothing).count() == 0
