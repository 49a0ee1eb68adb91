"""Benchmark passages inside documents.

Text is compared in windows as long as a benchmark item.  Only windows that
share a word shingle with some item can be similar to one, so only those get a
SimHash.  A multi-index over fingerprint blocks returns every item within the
radius, and the weighted similarity of the shingles then decides.
"""

from __future__ import annotations

from collections import Counter
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentflow.llm import text_blocks as tb
from commentflow.session import read_table, ship_package

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# A window with similarity 0.8 differs from its item in about 10 of 64 bits,
# with a standard deviation of 3.
RADIUS = 20
BLOCK_BITS = (10, 9, 9, 9, 9, 9, 9)
PASS_CHARS = 16_000_000
TABLE_BITS = 20

_FOUND = "array<struct<item_id:long,start:int,end:int,similarity:double>>"


# Code points from first to last.  Scripts written without spaces: Thai, Lao,
# Myanmar, Khmer, kana and Chinese characters.
UNSPACED = ((0xE00, 0xEFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3005, 0x3007), (0x3040, 0x30FF), (0x3100, 0x312F), (0x31F0, 0x31FF), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0xFF66, 0xFF9F), (0x20000, 0x3FFFF))
# General, Chinese and full-width punctuation, and full-width spaces.
PUNCTUATION = ((0x2000, 0x206F), (0x3000, 0x3004), (0x3008, 0x303F), (0x30FB, 0x30FB), (0xFF01, 0xFF0F), (0xFF1A, 0xFF20), (0xFF3B, 0xFF40), (0xFF5B, 0xFF65))


def _within(codes: np.ndarray, ranges: tuple) -> np.ndarray:
    return reduce(np.logical_or, [(codes >= first) & (codes <= last) for first, last in ranges])


def text_words(block: tb.Block) -> tb.Words:
    """Words of a block in lower case.  In scripts written without spaces every
    character is a word."""
    data = tb.lower(block.data)
    words = tb.words(block, data, tb.IS_WORD)
    lead = np.flatnonzero(data >= 0xE0)
    if not len(lead):
        return words
    size = 3 + (data[lead] >= 0xF0)
    codes = data[lead].astype(np.int64) & np.where(size == 3, 0x0F, 0x07)
    for i in (1, 2, 3):
        more = data[np.minimum(lead + i, len(data) - 1)] & 0x3F
        codes = np.where(i < size, codes << 6 | more, codes)
    gap = _within(codes, PUNCTUATION)
    cut = gap | _within(codes, UNSPACED)
    if not cut.any():
        return words
    edges = np.unique(np.concatenate([words.start, words.end, lead[cut], lead[cut] + size[cut]]))
    start, end = edges[:-1], edges[1:]
    word = np.searchsorted(words.start, start, "right") - 1
    kept = (start < words.end[word]) & ~np.isin(start, lead[gap])
    return tb.Words(words.doc[word[kept]], start[kept], end[kept], words.sums)


def shingles(hashes: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Hash of every run of ``size`` word hashes."""
    total = np.zeros(max(len(hashes) - size + 1, 0), np.uint64)
    for i in range(size):
        total = total * np.uint64(0xD1342543DE82EF95) + hashes[i : i + len(total)]
    return tb.mix(total)


def simhashes(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Fingerprint of each window ``values[start : start + size]``."""
    out = np.zeros(len(starts), np.uint64)
    for at in range(0, len(starts), 2048):
        size, start = sizes[at : at + 2048], starts[at : at + 2048]
        ends = np.cumsum(size)
        place = np.arange(ends[-1]) - np.repeat(ends - size, size) + np.repeat(start, size)
        bits = np.unpackbits(values[place].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts = np.add.reduceat(bits.astype(np.int32), ends - size, axis=0)
        out[at : at + 2048] = np.packbits(2 * counts > size[:, None], axis=1, bitorder="little").view(np.uint64).ravel()
    return out


class ItemIndex:
    """Shingles and fingerprints of benchmark items, ready for lookups."""

    def __init__(self, ids: list[int | None], texts: list[str | None]):
        self.ids, self.shingles = [], []
        brief: dict[int, list[tuple[int, int | None]]] = {}
        for block in tb.blocks(pa.array(texts, pa.string())):
            words = text_words(block)
            cuts = np.searchsorted(words.doc, np.arange(len(block.starts) + 1))
            hashes = words.hashes()
            for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
                if b - a >= SHINGLE_WORDS:
                    self.ids.append(ids[block.first + i])
                    self.shingles.append(shingles(hashes[a:b]))
                elif b > a:
                    brief.setdefault(int(b - a), []).append((int(shingles(hashes[a:b], b - a)[0]), ids[block.first + i]))
        self.sizes = np.array([len(x) for x in self.shingles], np.int64)
        self.weights = [Counter(x.tolist()) for x in self.shingles]
        values = np.concatenate([*self.shingles, np.zeros(0, np.uint64)])
        item = np.repeat(np.arange(len(self.sizes)), self.sizes)
        offset = np.arange(len(values)) - np.repeat(np.cumsum(self.sizes) - self.sizes, self.sizes)
        spots = np.unique(np.stack([values, offset.astype(np.uint64), self.sizes[item].astype(np.uint64)]), axis=1)
        self.values, self.first = np.unique(spots[0], return_index=True)
        self.first = np.append(self.first, spots.shape[1])
        self.offset, self.size = spots[1].astype(np.int64), spots[2].astype(np.int64)
        self.table = np.zeros(1 << TABLE_BITS, bool)
        self.table[self.values & np.uint64((1 << TABLE_BITS) - 1)] = True
        self.prints = simhashes(values, np.cumsum(self.sizes) - self.sizes, self.sizes)
        self.near = [self._neighbours(shift, bits) for shift, bits in self._blocks()]
        # Items shorter than a shingle: by number of words, each one's hash and number.
        self.brief = {}
        for size, entries in brief.items():
            entries.sort(key=lambda entry: entry[0])
            self.brief[size] = np.array([value for value, _ in entries], np.uint64), len(self.ids)
            self.ids += [item for _, item in entries]

    @staticmethod
    def _blocks():
        return [(sum(BLOCK_BITS[:i]), bits) for i, bits in enumerate(BLOCK_BITS)]

    def _neighbours(self, shift: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
        """Items by each value that a block within the radius can take.

        Two fingerprints within ``RADIUS`` bits differ in at most
        ``RADIUS // len(BLOCK_BITS)`` bits in one block or more.
        """
        own = (self.prints >> np.uint64(shift)) & np.uint64((1 << bits) - 1)
        flips = np.arange(1 << bits, dtype=np.uint64)
        flips = flips[np.bitwise_count(flips) <= RADIUS // len(BLOCK_BITS)]
        value = (own[:, None] ^ flips).ravel()
        item = np.repeat(np.arange(len(own)), len(flips))
        order = np.argsort(value, kind="stable")
        return np.searchsorted(value[order], np.arange((1 << bits) + 1)), item[order]

    def within_radius(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All (window, item) pairs whose fingerprints lie within the radius."""
        pairs = []
        for (shift, bits), (first, items) in zip(self._blocks(), self.near):
            value = ((prints >> np.uint64(shift)) & np.uint64((1 << bits) - 1)).astype(np.int64)
            window, place = spread(first[value], first[value + 1])
            item = items[place]
            close = np.bitwise_count(prints[window] ^ self.prints[item]) <= RADIUS
            pairs.append(window[close] * len(self.ids) + item[close])
        pair = np.unique(np.concatenate(pairs))
        return pair // len(self.ids), pair % len(self.ids)

    def search(self, texts: pa.Array) -> list[list[dict]]:
        """Per text, the best window of each item found in it."""
        found: list[dict] = [{} for _ in range(len(texts))]
        for block in tb.blocks(texts) if self.ids else ():
            words = text_words(block)
            hashes = words.hashes()
            self._find_brief(block, words, hashes, found)
            values = shingles(hashes)
            if not len(self.values):
                continue
            hit = np.flatnonzero(self.table[values & np.uint64((1 << TABLE_BITS) - 1)])
            place = np.minimum(np.searchsorted(self.values, values[hit]), len(self.values) - 1)
            same = self.values[place] == values[hit]
            which, spot = spread(self.first[place[same]], self.first[place[same] + 1])
            start, size = hit[same][which] - self.offset[spot], self.size[spot]
            doc = words.doc[hit[same][which]]
            # Near the ends of a text, windows are moved inside it.
            low = np.searchsorted(words.doc, doc)
            high = np.searchsorted(words.doc, doc, "right") - SHINGLE_WORDS + 1
            start = np.maximum(np.minimum(start, high - size), low)
            size = np.minimum(size, high - start)
            if not (size > 0).any():
                continue
            start, size = np.unique(np.stack([start, size])[:, size > 0], axis=1)
            for at in range(0, len(start), 4096):
                self._verify(block, words, values, start[at : at + 4096], size[at : at + 4096], found)
        by_place = [sorted(text.items(), key=lambda entry: (entry[1]["start"], entry[0])) for text in found]
        return [[{"item_id": self.ids[item], **best} for item, best in text] for text in by_place]

    def _find_brief(self, block, words, hashes, found) -> None:
        """Add the first place of every item that is shorter than a shingle."""
        for size, (known, number) in self.brief.items():
            values = shingles(hashes, size)
            low = np.searchsorted(known, values)
            at = np.flatnonzero(known[np.minimum(low, len(known) - 1)] == values)
            at = at[words.doc[at] == words.doc[at + size - 1]]
            _, first = np.unique(words.doc[at] * len(known) + low[at], return_index=True)
            for place in at[first].tolist():
                doc, begin, end = int(words.doc[place]), words.start[place], words.end[place + size - 1]
                before = _characters(block.data[block.starts[doc] : begin])
                span = {"start": before, "end": before + _characters(block.data[begin:end]), "similarity": 1.0}
                for item in range(int(low[place]), int(np.searchsorted(known, values[place], "right"))):
                    found[block.first + doc][number + item] = span

    def _verify(self, block, words, values, start, size, found) -> None:
        window, item = self.within_radius(simhashes(values, start, size))
        for w, i in zip(window.tolist(), item.tolist()):
            first, last = int(start[w]), int(start[w] + size[w])
            here = Counter(values[first:last].tolist())
            shared = sum((here & self.weights[i]).values())
            similarity = shared / (last - first + int(self.sizes[i]) - shared)
            doc = int(words.doc[first])
            best = found[block.first + doc].get(i)
            if similarity >= SIMILARITY and (best is None or similarity > best["similarity"]):
                begin, end = words.start[first], words.end[last + SHINGLE_WORDS - 2]
                before = _characters(block.data[block.starts[doc] : begin])
                length = _characters(block.data[begin:end])
                found[block.first + doc][i] = {"start": before, "end": before + length, "similarity": similarity}


def _characters(data: np.ndarray) -> int:
    """Code points in UTF-8 bytes."""
    return int(np.count_nonzero((data & 0xC0) != 0x80))


def spread(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every number of each range ``first`` to ``last``, with its range's row."""
    size = last - first
    row = np.repeat(np.arange(len(size)), size)
    return row, np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size) + first[row]


def _searching(index: ItemIndex):
    """A column function that finds the items of ``index``."""
    fields = [("item_id", pa.int64()), ("start", pa.int32()), ("end", pa.int32()), ("similarity", pa.float64())]

    @F.arrow_udf(_FOUND)
    def search(texts: pa.Array) -> pa.Array:
        return pa.array(index.search(texts), pa.list_(pa.struct(fields)))

    return search.asNondeterministic()


def with_passages(documents: DataFrame, items: DataFrame, brief: bool = True) -> DataFrame:
    """Add ``passages``: the benchmark items that each text contains.

    An entry holds item_id, the code points start to end (exclusive) of the
    most similar window, and its similarity, 0.8 or more.  Null and empty texts
    hold none.  Items under five words are found where all their words follow
    each other, or not at all if ``brief`` is false.  An old ``passages`` column is replaced.  Large benchmarks are searched in
    several passes, each with ``PASS_CHARS`` characters of items or about that.
    """
    items = items.select(F.col("item_id").cast("long").alias("item_id"), "text").where(F.col("text").isNotNull())
    passes = int((items.agg(F.sum(F.length("text"))).first()[0] or 0) // PASS_CHARS) + 1
    found = []
    for number in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number).distinct().collect()
        index = ItemIndex([row["item_id"] for row in part], [row["text"] for row in part])
        if not brief:
            index.brief = {}
        found.append(_searching(index)("text"))
    return documents.withColumn("passages", reduce(F.concat, found))


def document_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in a document.

    Columns: doc_id, item_id, start, end, similarity.
    """
    ship_package(spark)
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = with_passages(documents, read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", F.explode("passages").alias("p")).select("doc_id", "p.*")
