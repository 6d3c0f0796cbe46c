"""Ranked search for whole texts by their words, with bit-sliced Bloom signatures to rule documents out.

The documents of a task are taken in blocks. A block's signature is a table of bits with a column per document; a word
sets the bits of its document in the few rows that its hash names, and more rows if it occurs several times. The rows
of a search term, combined, mark every document that holds the term and some that don't, so the weighted sum of a
search's rows bounds each document's score from above. Only documents whose bound reaches the best scores found so far
are scored exactly. A task passes on no more than the best documents of each search.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from heapq import heappush, heappushpop
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: ASCII letters in lower case, digits and all bytes beyond ASCII make up terms; every other byte separates them.
FOLD = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: Rows of a signature, documents in a block, and different words of a block's documents after which it ends early.
ROWS, BLOCK_DOCS, BLOCK_WORDS = 1 << 14, 2048, 1 << 20
#: Occurrences from which a word sets more rows, and the most occurrences that the rows before stand for.
LEVELS = ((1, 1), (2, 3), (4, math.inf))
#: Searches, and bytes of their texts, that one pass over the documents answers.
PASS_SEARCHES, PASS_BYTES = 4096, 1 << 22


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in order, with repeats; null has none."""
    return (text or "").encode().translate(FOLD).split()


def length_norm(words: np.ndarray | int, docs: int, total: int) -> np.ndarray | int:
    """How much the length of a document counts against it: 100 for the mean length."""
    return 75 + 25 * words * docs // max(1, total)


@dataclass
class Search:
    """The different terms of a search text with how much each counts: its weight times its occurrences."""

    words: list[bytes]
    weights: list[int]
    places: np.ndarray  # of the terms in the pass's table of terms
    best: list[tuple[int, float, int | None]] = field(default_factory=list)  # a heap of (score, -id, id)

    def score(self, counts: dict[bytes, int], norm: int) -> int:
        found = ((w, counts[word]) for word, w in zip(self.words, self.weights) if word in counts)
        return sum(w * (1_000_000_000 * n // (1000 * n + 12 * norm)) for w, n in found)


def signature(counts: list[dict[bytes, int]]) -> np.ndarray:
    """The bits of a block: a packed row per hash value, a column per document."""
    bits = np.zeros((ROWS, -(-len(counts) // 8) * 8), bool)
    sizes = np.fromiter(map(len, counts), np.int64, len(counts))
    hashes = np.fromiter(map(hash, chain.from_iterable(counts)), np.int64, sizes.sum())
    times = np.fromiter(chain.from_iterable(c.values() for c in counts), np.int64, sizes.sum())
    docs = np.repeat(np.arange(len(counts)), sizes)
    for level, (least, _) in enumerate(LEVELS):
        often = times >= least
        for row in _rows(hashes[often], level):
            bits[row, docs[often]] = True
    return np.packbits(bits, axis=1)


def _rows(hashes: np.ndarray, level: int) -> list[np.ndarray]:
    """The rows that words set at a level."""
    return [(hashes >> (16 * k + 2 * level)) & (ROWS - 1) for k in range(3)]


def _search(batches: Iterable[pa.RecordBatch], searches: list[tuple[list[bytes], list[int]]], docs: int, total: int, top: int) -> Iterator[pa.RecordBatch]:
    table = {word: k for k, word in enumerate(dict.fromkeys(chain.from_iterable(words for words, _ in searches)))}
    hashes = np.fromiter(map(hash, table), np.int64, len(table))
    asked = [Search(words, weights, np.array([table[w] for w in words], np.int64)) for words, weights in searches]
    counts: list[dict[bytes, int]] = []
    sizes: list[int] = []
    ids: list[int | None] = []

    def settle() -> None:
        bits = signature(counts)
        norms = length_norm(np.array(sizes), docs, total)
        seen = [np.bitwise_and.reduce([bits[row] for row in _rows(hashes, level)]) for level in range(len(LEVELS))]
        reach = [1e6 if most == math.inf else 1e9 * most / (1000 * most + 12 * norms) for _, most in LEVELS]
        steps = [now - before for now, before in zip(reach, [0.0, *reach])]
        for search in asked:
            weights = np.array(search.weights, float)
            bound = sum(step * (weights @ np.unpackbits(rows[search.places], axis=1, count=len(counts))) for rows, step in zip(seen, steps))
            bound = bound * (1 + 1e-9)
            least = search.best[0][0] if len(search.best) == top else 1
            likely = np.flatnonzero(bound >= least)
            for k in likely[np.argsort(-bound[likely], kind="stable")].tolist():
                if len(search.best) == top and bound[k] < search.best[0][0]:
                    break
                score = search.score(counts[k], int(norms[k]))
                if score > 0:
                    row = (score, -math.inf if ids[k] is None else -ids[k], ids[k])
                    (heappush if len(search.best) < top else heappushpop)(search.best, row)

    waiting = 0
    for batch in batches:
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            words = terms(text.as_py())
            if words:
                counts.append(Counter(words))
                sizes.append(len(words))
                ids.append(doc)
                waiting += len(counts[-1])
            if len(counts) == BLOCK_DOCS or waiting >= BLOCK_WORDS:
                settle()
                counts, sizes, ids, waiting = [], [], [], 0
    if counts:
        settle()
    found = [(k, doc, score) for k, search in enumerate(asked) for score, _, doc in search.best]
    columns = zip(*found) if found else ([], [], [])
    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int64(), pa.int64()))], names=["search", "doc_id", "score"])


def _count(batches: Iterable[pa.RecordBatch], wanted: frozenset[bytes]) -> Iterator[pa.RecordBatch]:
    """How many documents hold each wanted term, and for the null term how many have any term and how many these are."""
    held, docs, total = Counter(), 0, 0
    for batch in batches:
        for text in batch.column(0):
            words = terms(text.as_py())
            docs, total = docs + bool(words), total + len(words)
            held.update(wanted.intersection(words))
    columns = [pa.array([*held, None], pa.binary()), pa.array([*held.values(), docs], pa.int64()), pa.array([0] * len(held) + [total], pa.int64())]
    yield pa.RecordBatch.from_arrays(columns, names=["term", "docs", "words"])


def _passes(searches: DataFrame, item_col: str, text_col: str) -> Iterator[list[tuple[object, Counter]]]:
    """The searches in groups of bounded size."""
    group, size = [], 0
    for item, text in searches.select(item_col, text_col).toLocalIterator():
        group.append((item, Counter(terms(text))))
        size += len(text or "")
        if len(group) == PASS_SEARCHES or size >= PASS_BYTES:
            yield group
            group, size = [], 0
    if group:
        yield group


def ranked_search(
    docs: DataFrame, searches: DataFrame, top: int = 20, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", query_col: str = "text"
) -> DataFrame:
    """(item, rank, doc_id, score): the ``top`` documents of every search with the highest scores above 0.

    A term counts the more, the fewer documents hold it and the more often it stands in a document, relative to the
    document's length. Equal scores go by ascending id, a null id last. Texts of any length are read whole; null and
    empty ones are never found, and as searches find nothing. Repeated documents are found each by itself, and repeated
    searches are answered each by itself. All documents are read twice for every 4,096 searches.
    """
    spark, texts = docs.sparkSession, docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    shape, found = searches.select(F.lit(0).alias("search"), F.col(item_col).alias("item")).schema, []
    for group in _passes(searches, item_col, query_col):
        wanted = frozenset(chain.from_iterable(words for _, words in group))
        counted = texts.select("text").mapInArrow(lambda batches: _count(batches, wanted), "term binary, docs long, words long")
        held = {r.term and bytes(r.term): r for r in counted.groupBy("term").agg(F.sum("docs").alias("docs"), F.sum("words").alias("words")).collect()}
        n, total = (held[None].docs, held[None].words) if held else (0, 0)
        weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * r.docs + 1))) for t, r in held.items() if t is not None}
        asked = [([w for w in words if w in weight], [weight[w] * k for w, k in words.items() if w in weight]) for _, words in group]
        best = texts.mapInArrow(lambda batches: _search(batches, asked, n, total, top), "search int, doc_id long, score long")
        order = Window.partitionBy("search").orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_last())
        best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
        names = spark.createDataFrame([(k, item) for k, (item, _) in enumerate(group)], shape)
        found.append(best.join(names, "search").select("item", "rank", "doc_id", "score"))
    if not found:
        return searches.select(F.col(item_col).alias("item"), F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score")).limit(0)
    result = found[0]
    for more in found[1:]:
        result = result.unionAll(more)
    return result
