"""Fill-in-the-middle texts: cut into prefix, middle and suffix, and put in the order a model learns from.

A batch of texts is one run of bytes.  Its words are scanned for the places to
cut; each part of a text then moves as a whole, so a difference array holds
one entry per part, its running sum tells every byte how far it moves, and one
scatter writes all outputs.  Restoring finds the marks in the outputs and
gathers the bytes back by the same sums.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labledger.llm.words import CHUNK, SEPARATORS, slices, text_buffer

#: What stands before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")
_SEPARATES = np.isin(np.arange(256), np.frombuffer(SEPARATORS, np.uint8))


def _check_marks(marks: tuple[str, str, str]) -> list[np.ndarray]:
    """The marks as bytes, if a text without them can't form one where it meets another."""
    firsts = {m[:1] for m in marks}
    if "" in firsts or any(set(m[1:]) & firsts for m in marks) \
            or any(a is not b and a.startswith(b) for a in marks for b in marks):
        raise ValueError("marks must be told apart by their start, with a first character that isn't used again")
    return [np.frombuffer(m.encode(), np.uint8) for m in marks]


def _places(starts: np.ndarray, moves: np.ndarray, size: int):
    """For each stretch of ``size`` bytes, where its bytes go: those from ``starts[i]`` on move by ``moves[i]``."""
    steps, carried = np.diff(moves, prepend=0), 0
    for at in range(0, size, CHUNK):
        end = min(at + CHUNK, size)
        i, j = np.searchsorted(starts, [at, end])
        shift = np.zeros(end - at, np.int64)
        shift[0] = carried
        np.add.at(shift, starts[i:j] - at, steps[i:j])
        shift = np.cumsum(shift)
        carried = shift[-1]
        yield at, end, shift + np.arange(at, end)


def _texts(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)) \
        .cast(pa.string())


def _parts(lengths: np.ndarray, form: np.ndarray, at: np.ndarray, marks: list[np.ndarray]) -> np.ndarray:
    """Where prefix, middle and suffix (of these ``lengths``) begin in outputs that begin at ``at``."""
    p, s, m = map(len, marks)
    prefix, middle, suffix = lengths.T
    psm = np.stack([at + p, at + p + prefix + s + suffix + m, at + p + prefix + s], 1)
    spm = np.stack([at + s + suffix + p, at + s + suffix + p + prefix + m, at + s], 1)
    plain = np.stack([at, at + prefix, at + prefix + middle], 1)
    return np.where((form == "plain")[:, None], plain, np.where((form == "psm")[:, None], psm, spm))


def _arrange(texts: pa.Array, form: np.ndarray, draws: np.ndarray, marks: list[np.ndarray]) -> pa.StructArray:
    data, offsets = text_buffer(texts)
    begin, stop = offsets[:-1], offsets[1:]
    # A unit ends with each word, and with a text that ends in white space.
    ends = ~_SEPARATES[data]
    ends[:-1] &= _SEPARATES[data[1:]]
    ends[stop[stop > begin] - 1] = True
    ends = np.concatenate([[0], np.flatnonzero(ends) + 1])
    first = np.searchsorted(ends, begin, side="right")
    units = np.searchsorted(ends, stop, side="right") - first
    chosen = np.sort(draws % (units[:, None] + 1), axis=1)
    cuts = np.where(chosen > 0, ends[first[:, None] + chosen - 1], begin[:, None])
    starts = np.column_stack([begin, cuts])
    lengths = np.diff(np.column_stack([starts, stop]), axis=1)
    plain = form == "plain"
    to = np.concatenate([[0], np.cumsum(stop - begin + np.where(plain, 0, sum(map(len, marks))))])
    places = _parts(lengths, form, to[:-1], marks)
    out = np.empty(to[-1], np.uint8)
    for at, end, place in _places(starts.ravel(), (places - starts).ravel(), len(data)):
        out[place] = data[at:end]
    for mark, part in zip(marks, (0, 2, 1)):
        out[(places[~plain, part] - len(mark))[:, None] + np.arange(len(mark))] = mark
    begins = (data & 0xC0) != 0x80
    chars = [[np.count_nonzero(begins[a:b]), np.count_nonzero(begins[b:c])] for a, b, c in starts[~plain]]
    counts = np.zeros((len(form), 2), np.int64)
    counts[~plain] = np.reshape(chars, (-1, 2))
    return pa.StructArray.from_arrays(
        [pa.array(units), _texts(out, to), *[pa.array(counts[:, k], mask=plain) for k in (0, 1)]],
        ["units", "output", "prefix_chars", "middle_chars"])


def _restore(outputs: pa.Array, form: np.ndarray, marks: list[np.ndarray]) -> pa.Array:
    data, offsets = text_buffer(outputs)
    begin, stop = offsets[:-1], offsets[1:]
    marked = form != "plain"
    found = []
    for mark in marks:
        hit = np.ones(max(len(data) - len(mark) + 1, 0), bool)
        for k, byte in enumerate(mark):
            hit &= data[k:k + len(hit)] == byte
        at = np.flatnonzero(hit)
        owner = np.searchsorted(offsets, at, side="right") - 1
        at = at[marked[owner] & (at + len(mark) <= stop[owner])]
        found.append(begin.copy())
        found[-1][marked] = at + len(mark)
    prefix, suffix, middle = found
    p, s, m = map(len, marks)
    spm = form == "spm"
    lengths = np.stack([np.where(spm, middle - m, suffix - s) - prefix, stop - middle,
                        np.where(spm, prefix - p, middle - m) - suffix], 1)
    lengths[~marked] = np.stack([stop - begin, 0 * begin, 0 * begin], 1)[~marked]
    to = np.concatenate([[0], np.cumsum(lengths.sum(1))])
    starts = to[:-1, None] + np.cumsum(lengths, 1) - lengths
    out = np.empty(to[-1], np.uint8)
    for at, end, place in _places(starts.ravel(), (_parts(lengths, form, begin, marks) - starts).ravel(), to[-1]):
        out[at:end] = data[place]
    return _texts(out, to)


def _in_slices(texts: pa.Array, work, kind: pa.DataType) -> pa.Array:
    parts = [work(slice(i, j), texts.slice(i, j - i)) for i, j in slices(texts, most_bytes=2 << 20)]
    return pa.concat_arrays(parts) if parts else pa.array([], kind)


def fill_in_middle(docs: DataFrame, seed: int = 42, rate: int = 50, suffix_first: int = 80,
                   marks: tuple[str, str, str] = MARKS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` with its text cut and rearranged.

    ``fim_form`` is ``plain`` for the text as it stands, ``psm`` for prefix,
    suffix, middle, ``spm`` for suffix, prefix, middle, each after its mark of
    ``marks`` (for prefix, suffix, middle).  ``rate`` percent of the texts are
    rearranged, ``suffix_first`` percent of those as ``spm``.  Cuts fall after
    words.  ``fim_units`` counts the places to cut (a word with the white space
    before it, or white space at the end), ``fim_prefix_chars`` and
    ``fim_middle_chars`` the characters before and between the cuts (null if
    plain), and ``fim_output`` is the result.

    All choices come from a hash of ``seed`` and the id, so equal ids choose
    alike and a rerun agrees; a null id counts as empty.  A null text is
    empty; empty texts and texts that hold a mark stay plain.  Input columns
    whose names start with ``fim_`` are left out.
    """
    known = _check_marks(marks)
    parts = "struct<units long, output string, prefix_chars long, middle_chars long>"

    @F.arrow_udf(parts)
    def arrange(texts: pa.Array, form: pa.Array, a: pa.Array, b: pa.Array) -> pa.Array:
        draws, forms = np.stack([a.to_numpy(), b.to_numpy()], 1), form.to_numpy(zero_copy_only=False)
        return _in_slices(texts, lambda at, part: _arrange(part, forms[at], draws[at], known), pa.struct(
            {"units": pa.int64(), "output": pa.string(), "prefix_chars": pa.int64(), "middle_chars": pa.int64()}))

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    plain = (text == "") | (draws[2] % 100 >= rate)
    for mark in marks:
        plain |= text.contains(mark)
    form = F.when(plain, "plain").when(draws[3] % 100 < suffix_first, "spm").otherwise("psm")
    kept = [c for c in docs.columns if not c.startswith("fim_")]
    done = docs.select(*kept, form.alias("fim_form"), arrange(text, form, draws[0], draws[1]).alias("fim_parts"))
    return done.select(*kept, "fim_form", *[F.col("fim_parts")[n].alias(f"fim_{n}")
                                            for n in ("units", "output", "prefix_chars", "middle_chars")])


def restore_text(output: Column, form: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The text that ``fill_in_middle`` was given, from its output and form alone; null counts as empty."""
    known = _check_marks(marks)

    @F.arrow_udf("string")
    def restore(outputs: pa.Array, form: pa.Array) -> pa.Array:
        forms = form.to_numpy(zero_copy_only=False)
        return _in_slices(outputs, lambda at, part: _restore(part, forms[at], known), pa.string())

    return restore(F.coalesce(output, F.lit("")), F.coalesce(form, F.lit("plain")))
