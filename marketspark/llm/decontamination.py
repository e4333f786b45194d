"""Benchmark items inside documents, found within an error budget by the pigeonhole principle.

An item that occurs with at most k edits has, cut into k + 1 pieces, at least one piece without an edit. All
pieces are looked up in one pass over a text (Aho-Corasick), and the text around a hit is compared with the whole
item by Myers' bit-parallel edit distance. Letter case, punctuation and spacing don't count as differences.
"""

from __future__ import annotations

import re
import sys
from bisect import bisect_right
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

WORD = re.compile(r"\w+")
# Edits allowed for each character of an item.
ERROR_RATE = 0.06
# Items with fewer characters in their words are phrases that any text may hold, and are not looked for.
MIN_ITEM_CHARS = 40
# Characters of benchmark text that one pass looks for; a larger benchmark is worked off in several passes.
BLOCK_CHARS = 4_000_000


def lower(text: str) -> str:
    """Lower case of the same length: only the dotted capital I would become two characters."""
    return text.replace("\u0130", "i").lower()


def plain(text: str) -> str:
    return f" {' '.join(WORD.findall(lower(text)))} "


def closest_end(pattern: dict[str, int], size: int, text: str) -> tuple[int, int]:
    """(distance, end) of the substring of text that is nearest to the pattern (bit masks by character)."""
    full, last = (1 << size) - 1, 1 << (size - 1)
    plus, minus, score, best = full, 0, size, (size, 0)
    for at, char in enumerate(text, 1):
        equal = pattern.get(char, 0)
        down = equal | minus
        across = (((equal & plus) + plus) ^ plus) | equal
        up = minus | (full & ~(across | plus))
        low = plus & across
        if up & last:
            score += 1
        elif low & last:
            score -= 1
        up, low = (up << 1) & full, (low << 1) & full
        plus, minus = low | (full & ~(down | up)), up & down
        if score < best[0]:
            best = score, at
    return best


def masks(item: str) -> dict[str, int]:
    out: dict[str, int] = {}
    for k, char in enumerate(item):
        out[char] = out.get(char, 0) | 1 << k
    return out


class Finder:
    """Finds a bounded list of items (item_id, text) in texts."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float):
        self.items, self.pieces = [], ahocorasick.Automaton()
        places: dict[str, list[tuple[int, int]]] = {}
        for item_id, text in items:
            item = plain(text)
            if len(item) < MIN_ITEM_CHARS:
                continue
            budget = int(len(item) * error_rate)
            cuts = [len(item) * k // (budget + 1) for k in range(budget + 2)]
            for a, b in zip(cuts, cuts[1:]):
                places.setdefault(item[a:b], []).append((len(self.items), a))
            self.items.append((item_id, item, budget, masks(item), masks(item[::-1])))
        for piece, at in places.items():
            self.pieces.add_word(piece, (len(piece), at))
        self.pieces.make_automaton()

    def matches(self, text: str | None) -> list[dict]:
        """Occurrences in text, with offsets in code points; several of an item don't overlap."""
        if not text or not self.items:
            return []
        whole, found, tried = plain(text), [], set()
        for end, (size, at) in self.pieces.iter(whole):
            for n, offset in at:
                start = end + 1 - size - offset
                if (n, start) in tried or any(m == n and a <= end < b for m, a, b, _ in found):
                    continue
                tried.add((n, start))
                _, item, budget, ahead, back = self.items[n]
                if whole.startswith(item, max(0, start)):
                    found.append((n, start, start + len(item), 0))
                    continue
                left = max(0, start - budget)
                distance, stop = closest_end(ahead, len(item), whole[left:start + len(item) + budget])
                if distance <= budget:
                    stop += left
                    _, length = closest_end(back, len(item), whole[max(0, stop - len(item) - budget):stop][::-1])
                    found.append((n, stop - length, stop, distance))
        if not found:
            return []
        # Offsets of words, to lead positions in the plain text back to the text itself.
        spans, at, starts = [m.span() for m in WORD.finditer(lower(text))], 1, []
        for a, b in spans:
            starts.append(at)
            at += b - a + 1
        word = lambda place: max(0, bisect_right(starts, place) - 1)
        return [{"item_id": self.items[n][0], "start": spans[word(a + 1)][0], "end": spans[word(b - 2)][1],
                 "distance": d} for n, a, b, d in sorted(found, key=lambda x: x[1:3])]


def finders(benchmark: DataFrame, error_rate: float) -> Iterator[Finder]:
    """One finder for each block of at most about BLOCK_CHARS characters of benchmark (item_id, text)."""
    items = benchmark.where("text is not null").select("item_id", "text")
    blocks = int(items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS + 1
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    for k in range(blocks):
        yield Finder(sorted(map(tuple, items.where(part == k).distinct().collect()), key=str), error_rate)


def leaks(docs: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE) -> DataFrame:
    """(doc_id, item_id, start, end, distance): every occurrence of a benchmark item in a document.

    Null and empty texts match nothing, nor do items of fewer than MIN_ITEM_CHARS characters. Repeated items are looked up once, repeated documents give
    repeated rows, and other columns are ignored. start and end are code points, end exclusive; distance
    counts edits between the lower-cased words of both.
    """
    docs, parts = docs.select("doc_id", "text"), []
    for finder in finders(benchmark, error_rate):
        def batches(source, finder=finder):
            for batch in source:
                found = [(i, m) for i, t in enumerate(batch.column("text").to_pylist()) for m in finder.matches(t)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array([i for i, _ in found], pa.int64())),
                     *[pa.array([m[c] for _, m in found], pa.int64()) for c in ("item_id", "start", "end", "distance")]],
                    names=["doc_id", "item_id", "start", "end", "distance"])
        parts.append(docs.mapInArrow(batches, "doc_id long, item_id long, start long, end long, distance long"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def without_leaks(docs: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE) -> DataFrame:
    """The rows of docs whose text holds no benchmark item; all columns are kept."""
    for finder in finders(benchmark, error_rate):
        def batches(source, finder=finder):
            for batch in source:
                yield batch.filter(pa.array([not finder.matches(t) for t in batch.column("text").to_pylist()], pa.bool_()))
        docs = docs.mapInArrow(batches, docs.schema)
    return docs
