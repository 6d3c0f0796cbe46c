"""Near-duplicate documents by SimHash fingerprints, with pigeonring filtering of the candidate pairs.

Two 64-bit fingerprints are linked when at most ``max_bits`` (3 at most) of their bits differ. Seen as a ring of
eight 8-bit segments, a linked pair has a start segment from which every chain of l consecutive segments holds at
most floor(3 l / 8) differing bits: none in the first two segments, one in the first five, two in the first seven.
So the first two segments and two of the next three are equal, and these 32 bits are the key under which
candidates meet: 24 keys for each fingerprint. Candidates that pass the chain of seven get the full check.

Keys are dealt out by range, so a frequent key spreads over many tasks. Runs of a key that a partition border cuts,
or that are long, are dealt again under 52 bits: four-bit groups of the rest that are equal for any linked pair.
At most 4,096 different fingerprints share 52 bits, so no task ever compares a larger group.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import new_name, numbered, row_key, saved, text_of
from .components import connected_components

SEED = 42
BLOCK = 1 << 16
LONG_RUN = 4096
#: Bits of the first two segments and two of the next three, counted from the start segment at the top.
KEY_MASKS = [0xFFFF << 48 | sum(0xFF << (40 - 8 * k) for k in range(3) if k != skip) for skip in range(3)]
FIRST_SEVEN = np.uint64((1 << 64) - 256)


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The SimHash of ``text`` as an unsigned 64-bit number; 0 for a text without words.

    A-Z are lower-cased, words are separated by ASCII white space, and a text with fewer words than a shingle is one
    shingle. A bit is set if it is set in more than half of the shingles' hashes. Memory stays bounded for any length.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    total, ones = max(1, len(words) - shingle_words + 1), np.zeros(64, np.int64)
    for at in range(0, total, BLOCK):
        part = words[at : at + BLOCK + shingle_words - 1]
        shingles = zip(*(part[k:] for k in range(shingle_words))) if len(words) >= shingle_words else [words]
        hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(x), SEED) for x in shingles), np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """(id, fp) for every row, fp being the fingerprint's 64 bits as a long."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([_signed(fingerprint(x, shingle_words)) for x in texts], dtype="int64")

    return docs.select(F.col(id_col).alias("id"), of(text_of(text_col)).alias("fp"))


def _run_links(values: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """Links that connect what is linked within one long run: a search that reaches each value once."""
    left = np.arange(len(values))
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            near = np.bitwise_count(values[left] ^ values[at]) <= max_bits
            found, left = left[near], left[~near]
            reached.extend(found)
            yield from ((at, x) for x in found)


def _links(run: np.ndarray, values: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of linked values. ``run`` numbers the runs; long runs only give links that connect their members."""
    size = np.bincount(run)[run]
    left, right = [], []
    at, step = np.flatnonzero((size > 1) & (size <= 32)), 1
    while len(at := at[at + step < len(run)]) and len(at := at[run[at + step] == run[at]]):
        differ = values[at] ^ values[at + step]
        hit = at[np.bitwise_count(differ & FIRST_SEVEN) <= 2]
        hit = hit[np.bitwise_count(values[hit] ^ values[hit + step]) <= max_bits]
        left.append(hit)
        right.append(hit + step)
        step += 1
    for start in np.unique(run[size > 32]):
        own = np.flatnonzero(run == start)
        if pairs := list(_run_links(values[own], max_bits)):
            a, b = np.array(pairs).T
            left.append(own[a])
            right.append(own[b])
    return (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (left, right))


def _compare(batches: Iterable[pa.RecordBatch], max_bits: int, whole: bool) -> Iterator[pa.RecordBatch]:
    """Links within runs of equal (chain, key), read in this order; ``whole``: no run continues in another partition.

    Rows of runs that may continue elsewhere, or are long, come out again with ``b`` null.
    """

    def out(chain: np.ndarray, a: np.ndarray, b: np.ndarray | None) -> pa.RecordBatch:
        ends = [pa.array(a.view(np.int64)), pa.nulls(len(a), pa.int64()) if b is None else pa.array(b.view(np.int64))]
        return pa.RecordBatch.from_arrays([pa.array(chain), *ends], names=["chain", "a", "b"])

    rest = [np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.uint64)]
    passed = None  # the run whose rows all go on
    for batch in batches:
        new = [batch.column(k).to_numpy(zero_copy_only=False) for k in range(3)]
        chain, key, value = (np.concatenate([a, b.view(a.dtype)]) for a, b in zip(rest, new))
        if not len(key):
            continue
        if passed is None and not whole:
            passed = chain[0], key[0]
        if passed:
            n = int(np.argmin(np.append((chain == passed[0]) & (key == passed[1]), False)))
            if n:
                yield out(chain[:n], value[:n], None)
            chain, key, value = chain[n:], key[n:], value[n:]
        if not len(key):
            rest = [chain, key, value]
            continue
        run = np.append(0, np.cumsum((chain[1:] != chain[:-1]) | (key[1:] != key[:-1])))
        last = int(np.argmax(run == run[-1]))
        a, b = _links(run[:last], value[:last], max_bits)
        yield out(chain[:last][a], value[:last][a], value[:last][b])
        rest = [chain[last:], key[last:], value[last:]]
        if not whole and len(rest[0]) > LONG_RUN:
            passed = chain[-1], key[-1]
            yield out(rest[0], rest[2], None)
            rest = [x[:0] for x in rest]
    if len(rest[0]):
        if whole:
            a, b = _links(np.zeros(len(rest[0]), np.int64), rest[2], max_bits)
            yield out(rest[0][a], rest[2][a], rest[2][b])
        else:
            yield out(rest[0], rest[2], None)


def near_links(values: DataFrame, max_bits: int = 3) -> DataFrame:
    """(a, b) links between the distinct longs ``fp`` of ``values`` that join all values within ``max_bits`` bits.

    The links connect the same values as all close pairs do, but a dense group gives few more links than members.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits must be from 0 to 3")
    turned = [F.shiftleft("fp", 8 * k).bitwiseOR(F.shiftrightunsigned("fp", 64 - 8 * k)) if k else F.col("fp") for k in range(8)]
    keys = [
        F.struct(F.lit(3 * k + j).alias("chain"), turned[k].bitwiseAND(F.lit(_signed(mask))).alias("key"), turned[k].alias("value"))
        for k in range(8)
        for j, mask in enumerate(KEY_MASKS)
    ]
    dealt = values.select(F.inline(F.array(*keys)))
    order, shape = ["chain", "key", "value"], "chain int, a long, b long"
    first = saved(
        dealt.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(lambda x: _compare(x, max_bits, False), shape)
    )
    # 52 equal bits: the 32 of the key and five of the eight four-bit groups that it leaves out
    masks = []
    for mask in KEY_MASKS:
        groups = [0xF << k for k in range(0, 64, 4) if not mask >> k & 0xF]
        masks.append(F.array(*(F.lit(_signed(mask | sum(x))) for x in combinations(groups, 5))))
    again = first.where("b is null").withColumn("mask", F.explode(F.element_at(F.array(*masks), F.col("chain") % 3 + 1)))
    again = again.select("chain", F.xxhash64("mask", F.col("a").bitwiseAND(F.col("mask"))).alias("key"), F.col("a").alias("value"))
    second = again.repartition("chain", "key").sortWithinPartitions(*order).mapInArrow(lambda x: _compare(x, max_bits, True), shape)
    links = first.where("b is not null").unionAll(second).withColumn("by", F.expr("8 * (chain div 3)").cast("int"))
    return links.select(*(F.expr(f"shiftrightunsigned({c}, by) | shiftleft({c}, 64 - by)").alias(c) for c in "ab")).distinct()


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 3
) -> DataFrame:
    """One row (id, fp, component) per document; component is the smallest id that links of close fingerprints reach.

    Null and empty texts share fingerprint 0 and form a group like any other. Rows with equal fingerprints are in one
    group, also repeated rows. Null ids never name a group, unless it has no other. An empty table gives no rows;
    columns other than the two named are ignored.
    """
    prints = saved(fingerprints(docs, id_col, text_col, shingle_words))
    nodes = prints.groupBy("fp").agg(F.min("id").alias("first"))
    links = near_links(nodes.select("fp"), max_bits)
    ends = links.join(nodes.toDF("a", "left"), "a").join(nodes.toDF("b", "right"), "b")
    groups = connected_components(ends, "left", "right")
    named = nodes.join(groups, F.col("first") == F.col("node"), "left").select("fp", F.coalesce("component", "first").alias("component"))
    return prints.join(named, "fp").select("id", "fp", "component")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 3, row: Column | None = None) -> DataFrame:
    """``docs`` with exactly one row of each group of near duplicates, one with the smallest id. A null id comes last.

    ``row`` may tell the rows apart (see ``common.numbered``); else ``docs`` is written once.
    """
    rows, name = numbered(docs, row)
    key = new_name("_key", rows)
    groups = near_duplicate_groups(rows.withColumn(key, row_key(id_col, text_col, name)), key, text_col, shingle_words, max_bits)
    copies = groups.where("id != component").select(F.col("id.row").alias(name))
    return rows.join(copies, name, "left_anti").select(*docs.columns)
