"""Fill-in-the-middle training texts: a text is cut in three and the middle moves to the end.

Cuts are given in units (code points, words or lines) but made in bytes. Each byte of a batch's UTF-8 buffer gets a
class by what begins there, and a wavelet matrix over the classes answers how many bytes of a class lie before a
place. Sums of such ranks count units, and bisection on them finds the byte where a unit begins. The three parts of
every text then share the batch's buffer; no text is decoded or copied.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# Classes of bytes: what begins there besides a code point. A continuation byte begins nothing.
NOTHING, CHARACTER, WORD, LINE, LINE_AND_WORD = range(5)
UNITS = {"characters": (CHARACTER, WORD, LINE, LINE_AND_WORD), "words": (WORD, LINE_AND_WORD), "lines": (LINE, LINE_AND_WORD)}
# Bytes of whole texts that one matrix covers; a longer text has a matrix of its own.
SECTION = 8_000_000


def byte_classes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Class of every byte of texts that begin at `starts`; words are parted by ASCII blanks, lines by newlines."""
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    begins_line = np.zeros(len(data), bool)
    begins_line[1:] = data[:-1] == 10
    begins_line[starts[starts < len(data)]] = True
    begins_word = ~blank
    begins_word[1:] &= blank[:-1] | begins_line[1:]
    classes = 1 + begins_word.view(np.uint8) + 2 * begins_line.view(np.uint8)
    classes[(data & 0xC0) == 0x80] = NOTHING
    return classes


class WaveletMatrix:
    """Ranks of small numbers: one row of bits for each binary digit, zeros moved before ones from row to row."""

    def __init__(self, values: np.ndarray, digits: int = 3):
        self.rows = []
        for digit in reversed(range(digits)):
            ones = (values >> digit & 1).astype(bool)
            words = np.packbits(ones, bitorder="little")
            words = np.pad(words, (0, 16 - len(words) % 8)).view("<u8")
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])
            self.rows.append((digit, words, before, len(values) - int(ones.sum())))
            values = np.concatenate([values[~ones], values[ones]])

    def rank(self, value: int, places: np.ndarray) -> np.ndarray:
        """How often `value` occurs before each place."""
        start, places = np.zeros(1, np.int64), places.astype(np.int64)
        for digit, words, before, zeros in self.rows:
            def ones(at):
                part = words[at >> 6] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1))
                return before[at >> 6] + np.bitwise_count(part)
            if value >> digit & 1:
                start, places = zeros + ones(start), zeros + ones(places)
            else:
                start, places = start - ones(start), places - ones(places)
        return places - start

    def count(self, values: tuple[int, ...], places: np.ndarray) -> np.ndarray:
        return sum(self.rank(v, places) for v in values)


def cut_section(data: np.ndarray, offsets: np.ndarray, draws: np.ndarray, unit: str) -> tuple[np.ndarray, ...]:
    """(units, first cut, second cut, characters before the first, between the cuts) of texts in one buffer.

    Text i is data[offsets[i]:offsets[i + 1]]; with n units, its cuts lie after draws % (n + 1) of them.
    """
    start, end = offsets[:-1], offsets[1:]
    matrix, wanted = WaveletMatrix(byte_classes(data, start)), UNITS[unit]
    seen = matrix.count(wanted, offsets)
    units = np.diff(seen)
    targets = np.sort(draws % (units + 1), axis=0)
    cuts = []
    for target in targets:
        # The last place with at most `target` units before it is where the next unit begins, or the end.
        low, high = start.copy(), end.copy()
        while (low < high).any():
            half = (low + high + 1) >> 1
            fits = matrix.count(wanted, half) - seen[:-1] <= target
            low, high = np.where(fits, half, low), np.where(fits, high, half - 1)
        cuts.append(np.where(target == 0, start, low))
    characters = [matrix.count(UNITS["characters"], p) for p in (start, *cuts)]
    return units, cuts[0], cuts[1], characters[1] - characters[0], characters[2] - characters[1]


def cut_texts(texts: pa.Array, first: pa.Array, second: pa.Array, unit: str) -> pa.StructArray:
    """struct(units, prefix_chars, middle_chars, parts) for texts without nulls; parts are prefix, middle, suffix."""
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    buffer = texts.buffers()[2] or pa.py_buffer(b"")
    data, draws = np.frombuffer(buffer, np.uint8), np.stack([first.to_numpy(False), second.to_numpy(False)])
    found, at = [], 0
    while at < len(texts):
        stop = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SECTION, side="right")) - 1)
        base = offsets[at]
        units, a, b, *characters = cut_section(data[base:offsets[stop]], offsets[at:stop + 1] - base, draws[:, at:stop], unit)
        found.append(np.stack([units, a + base, b + base, *characters]))
        at = stop
    units, a, b, before, between = np.concatenate(found, axis=1) if found else np.zeros((5, 0), np.int64)
    edges = np.append(np.stack([offsets[:-1], a, b], axis=1).ravel(), offsets[-1])
    parts = pa.LargeStringArray.from_buffers(3 * len(texts), pa.py_buffer(edges), buffer)
    parts = pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1, dtype=np.int32) * 3), parts)
    return pa.StructArray.from_arrays([pa.array(units), pa.array(before), pa.array(between), parts.cast(pa.list_(pa.string()))],
                                      names=["units", "prefix_chars", "middle_chars", "parts"])


def draws(key: Column, seed: int = 1) -> list[Column]:
    """Four numbers below 2**32 for each key, from the SHA-256 digest of `seed:key`."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]


def fill_in_middle(docs: DataFrame, seed: int = 1, changed: int = 90, suffix_first: int = 20,
                   unit: str = "characters") -> DataFrame:
    """docs (doc_id, text, ...) with `fim`: struct(units, form, prefix_chars, middle_chars, output).

    Of 100 texts about `changed` are rearranged, of which `suffix_first` in 100 begin with the suffix (form `spm`, else
    `psm`). Empty texts, and those that hold one of the three marks, stay as they are (form `plain`); a null text counts
    as empty. The draw depends on seed and doc_id alone, so repeated rows are cut alike, as are rows without a doc_id
    and with equal texts. Texts of any length are cut whole. A column `fim` of docs is replaced; all others are kept.
    """
    h1, h2, h3, h4 = draws(F.col("doc_id"), seed)
    text = F.coalesce("text", F.lit(""))

    @F.arrow_udf("units long, prefix_chars long, middle_chars long, parts array<string>")
    def cut(texts: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
        return cut_texts(texts, first, second, unit)

    marked = F.lit(False)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        marked = marked | text.contains(mark)
    form = F.when((text == "") | marked | (h3 % 100 >= changed), "plain").when(h4 % 100 < suffix_first, "spm").otherwise("psm")
    prefix, middle, suffix = [F.col("fim.parts")[k] for k in range(3)]
    output = (F.when(F.col("fim.form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
              .when(F.col("fim.form") == "spm", F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
              .otherwise(text))
    moved = lambda name: F.when(F.col("fim.form") != "plain", F.col(f"fim.{name}")).alias(name)
    cuts = docs.withColumn("fim", cut(text, h1, h2)).withColumn("fim", F.col("fim").withField("form", form))
    return cuts.withColumn("fim", F.struct("fim.units", "fim.form", moved("prefix_chars"), moved("middle_chars"), output.alias("output")))


def restored(output: Column, form: Column) -> Column:
    """The text from which an output was made."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))
