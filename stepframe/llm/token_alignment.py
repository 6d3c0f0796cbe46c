"""Alignment of two tokenizers' tokens over the same texts, by the bytes that they stand for.

Two tokens are linked where their byte ranges overlap. Between two neighbouring token ends, of whichever tokenizer, lies
exactly one link, so the links of a text are the outer join of both token tables on (document, end), read backwards to
fill the gaps. Places where both tables have an end cut the tokens into the smallest groups that cover the same bytes.

All of it works on whole columns: lists are flattened, sums run along each document, and tables are joined and grouped
in Arrow, a few megabytes of text at a time. Such a block counts in how many of its documents a pair of ids is linked,
and Spark adds these counts up. A block then gets back the totals of its own pairs only.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import workspace_dir
from .byte_pairs import SPLIT, ranks_path, read_ranks

PIECES_FILE = "piece_bpe_32k.model"
#: Bytes of text that are aligned at a time; a longer text is a block by itself.
BLOCK = 1 << 21
ALIGNED = (
    "block long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, groups_sha256 string, "
    "linked array<int>, times array<int>, pairs array<long>, holders array<int>"
)


class Vocabularies:
    """Both tokenizers, with the bytes and the length of each of their tokens."""

    def __init__(self, folder: str) -> None:
        import sentencepiece
        import tiktoken

        ranks = read_ranks(ranks_path(folder))
        self.bytes = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, PIECES_FILE))
        own = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            own[rank] = token
        piece = self.pieces.id_to_piece
        other = [
            bytes([int(piece(k)[3:5], 16)]) if self.pieces.is_byte(k) else piece(k).replace("▁", " ").encode() for k in range(self.pieces.vocab_size())
        ]
        self.tokens = pa.array(own, pa.large_binary()), pa.array(other, pa.large_binary())
        self.sizes = tuple(pc.binary_length(x) for x in self.tokens)
        self.names = tuple(pa.array(map(str, range(len(x))), pa.string()) for x in self.tokens)

    def encode(self, texts: list[str]) -> tuple[pa.Array, pa.Array]:
        """The ids of every text after a space, by both tokenizers. Strings of special tokens are plain text."""
        first = [self.bytes.encode_to_numpy(" " + t, disallowed_special=()) for t in texts]
        second = self.pieces.encode(texts, num_threads=1)
        return tuple(
            pa.LargeListArray.from_arrays(pa.array(np.cumsum([0, *map(len, lists)])), pa.array(np.concatenate([[], *lists]).astype(np.int32)))
            for lists in (first, second)
        )


@lru_cache(maxsize=1)
def vocabularies(folder: str) -> Vocabularies:
    pa.set_cpu_count(1)  # Spark already runs a task on every core
    return Vocabularies(folder)


def _spelled(ids: pa.LargeListArray, tokens: pa.Array) -> pa.Array:
    """The joined bytes of every list of ids."""
    joined = tokens.take(ids.flatten())
    ends = np.frombuffer(joined.buffers()[1], np.int64, len(joined) + 1)[ids.offsets.to_numpy()]
    return pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(ends), joined.buffers()[2]])


def _ends(ids: pa.LargeListArray, sizes: pa.Array, name: str) -> pa.Table:
    """(doc, end, name): every token with the number of its text and its end, counted in bytes from the text's start."""
    flat, doc = ids.flatten(), pc.list_parent_indices(ids)
    end = pc.cumulative_sum(sizes.take(flat))
    before = pa.concat_arrays([pa.array([0], end.type), end]).take(ids.offsets[:-1])
    return pa.table({"doc": doc, "end": pc.subtract(end, before.take(doc)), name: flat})


def segments(a: pa.LargeListArray, b: pa.LargeListArray, vocabulary: Vocabularies) -> pa.Table:
    """(doc, a, b, last) in order: every link, and whether both tokens end there. The lists must spell the same texts."""
    left, right = _ends(a, vocabulary.sizes[0], "a"), _ends(b, vocabulary.sizes[1], "b")
    both = left.join(right, ["doc", "end"], join_type="full outer", use_threads=False).sort_by([("doc", "ascending"), ("end", "ascending")])
    ends = [pc.is_valid(both[side].combine_chunks()) for side in "ab"]
    filled = [pc.fill_null_backward(both[side].combine_chunks()) for side in "ab"]
    return pa.table({"doc": both["doc"].combine_chunks(), "a": filled[0], "b": filled[1], "a_ends": ends[0], "b_ends": ends[1], "last": pc.and_(*ends)})


def _group_texts(links: pa.Table, docs: int, names: tuple[pa.Array, pa.Array]) -> pa.Array:
    """The groups of every text as ``a1,a2|b1;a3|b2,b3``; null for a text without tokens."""
    last = links["last"].to_numpy()
    group = np.cumsum(last) - last
    sides = []
    for side, name in zip("ab", names):
        own = links[f"{side}_ends"].to_numpy()
        ends = np.append(0, np.cumsum(np.bincount(group[own], minlength=int(last.sum()))))
        tokens = name.take(links[side].combine_chunks().filter(pa.array(own)))
        sides.append(pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), tokens), ","))
    groups = pc.binary_join_element_wise(*sides, "|")
    sizes = np.bincount(links["doc"].to_numpy()[last], minlength=docs)
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), groups), ";")


def _align(ids: list[int | None], texts: list[str], block: int, vocabulary: Vocabularies, with_groups: bool) -> pa.RecordBatch:
    """The rows of one block of documents; its pairs and their numbers of documents stand in the first row."""
    a, b = vocabulary.encode(texts)
    wanted = pa.array([(" " + t).encode() for t in texts], pa.large_binary())
    same = pc.and_(pc.equal(_spelled(a, vocabulary.tokens[0]), wanted), pc.equal(_spelled(b, vocabulary.tokens[1]), wanted))
    same = pc.and_(same, pa.array(map(bool, texts), pa.bool_()))
    empty = pa.scalar([], a.type)
    a, b = (pc.if_else(same, x, empty) for x in (a, b))
    links = segments(a, b, vocabulary)
    doc, size = links["doc"].to_numpy(), len(texts)
    groups = _group_texts(links, size, vocabulary.names)
    digests = [hashlib.sha256(t.as_buffer()).hexdigest() if ok else "" for t, ok in zip(groups, same.to_pylist())]

    pair = pc.bit_wise_or(pc.shift_left(links["a"].cast(pa.int64()), 32), links["b"].cast(pa.int64()))
    used = pa.table({"doc": links["doc"], "pair": pair}).group_by(["doc", "pair"], use_threads=False).aggregate([([], "count_all")])
    held = used.group_by("pair", use_threads=False).aggregate([([], "count_all")]).sort_by([("count_all", "descending"), ("pair", "ascending")])
    place = pc.index_in(used["pair"], held["pair"].combine_chunks())
    used = pa.table({"doc": used["doc"], "place": place, "times": used["count_all"]}).sort_by([("doc", "ascending"), ("place", "ascending")])
    stops = pa.array(np.append(0, np.cumsum(np.bincount(used["doc"].to_numpy(), minlength=size))), pa.int32())

    def first_row(values: pa.ChunkedArray, kind: pa.DataType) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array([0] + [len(values)] * size, pa.int32()), values.combine_chunks().cast(kind))

    def lists(name: str) -> pa.Array:
        return pa.ListArray.from_arrays(stops, used[name].combine_chunks().cast(pa.int32()))

    columns = {
        "block": pa.array([block] * size, pa.int64()),
        "doc_id": pa.array(ids, pa.int64()),
        "n_a": pc.list_value_length(a),
        "n_b": pc.list_value_length(b),
        "n_groups": pa.array(np.bincount(doc[links["last"].to_numpy()], minlength=size)),
        "n_links": pa.array(np.bincount(doc, minlength=size)),
        "groups": groups if with_groups else pa.nulls(size, pa.string()),
        "groups_sha256": pa.array(digests, pa.string()),
        "linked": lists("place"),
        "times": lists("times"),
        "pairs": first_row(held["pair"], pa.int64()),
        "holders": first_row(held["count_all"], pa.int32()),
    }
    return pa.RecordBatch.from_pydict(columns)


def _align_all(batches: Iterable[pa.RecordBatch], folder: str, with_groups: bool) -> Iterator[pa.RecordBatch]:
    vocabulary, block = vocabularies(folder), TaskContext.get().partitionId() << 32
    ids, texts, size = [], [], 0
    for batch in batches:
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            text = text.as_py() or ""
            if texts and size + len(text) > BLOCK:
                yield _align(ids, texts, block, vocabulary, with_groups)
                ids, texts, size, block = [], [], 0, block + 1
            ids.append(doc)
            texts.append(text)
            size += len(text)
    if texts:
        yield _align(ids, texts, block, vocabulary, with_groups)


def _weigh(docs: pa.Table, totals: pa.Table) -> pa.Table:
    """Every document of a block with the sums over its links of what the totals say of their pairs."""
    linked = docs["linked"].combine_chunks()
    rows = pa.table({"doc": pc.list_parent_indices(linked), "place": linked.flatten(), "times": docs["times"].combine_chunks().flatten()})
    rows = rows.join(totals.select(["place", "holders", "best"]), "place", join_type="inner", use_threads=False)
    times = rows["times"].cast(pa.int64())
    rows = pa.table({"doc": rows["doc"], "best": pc.multiply(times, rows["best"].cast(pa.int64())), "count": pc.multiply(times, rows["holders"])})
    sums = rows.group_by("doc", use_threads=False).aggregate([("best", "sum"), ("count", "sum")])
    places = pc.index_in(pa.array(range(len(docs)), sums["doc"].type), sums["doc"].combine_chunks())
    best, count = (pc.fill_null(sums[c].combine_chunks().take(places), 0) for c in ("best_sum", "count_sum"))
    kept = docs.select(["doc_id", "n_a", "n_b", "n_groups", "n_links"])
    return kept.append_column("n_best", best).append_column("count_sum", count).append_column("groups", docs["groups"]).append_column("groups_sha256", docs["groups_sha256"])


def align_tokens(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tokenizer_dir: str | None = None, with_groups: bool = False) -> DataFrame:
    """One row per document: how the tokens of a byte-level vocabulary (a) and a piece vocabulary (b) cover its text.

    n_a, n_b, n_groups and n_links count its tokens, the smallest groups that cover the same bytes, and its linked pairs
    of tokens. A pair of ids counts as many documents as link it anywhere; count_sum adds this up over the links, and
    n_best counts the links whose pair has the highest count of its a. groups_sha256 is the digest of the groups, which
    ``with_groups`` returns as text. Null and empty texts, and those that a tokenizer does not give back byte by byte,
    have no tokens. Repeated rows are documents of their own; an empty table gives no rows. ``tokenizer_dir`` defaults to
    the environment variable TOKENIZER_DIR. The aligned texts are written to the shared working folder once.
    """
    folder, path = tokenizer_dir or os.environ["TOKENIZER_DIR"], workspace_dir(docs.sparkSession, "aligned") + "/documents"
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    texts.mapInArrow(lambda batches: _align_all(batches, folder, with_groups), ALIGNED).write.option("compression", "zstd").parquet(path)
    aligned, held = (docs.sparkSession.read.parquet(path) for _ in range(2))

    held = held.where(F.size("pairs") > 0).select("block", F.posexplode(F.arrays_zip("pairs", "holders")).alias("place", "x"))
    held = held.select("block", "place", F.col("x.pairs").alias("pair"), F.col("x.holders").alias("holders"))
    totals = held.groupBy("pair").agg(F.sum("holders").alias("holders"))
    highest = F.max("holders").over(Window.partitionBy(F.shiftright("pair", 32)))
    totals = totals.withColumn("best", F.col("holders") == highest)
    known = held.drop("holders").join(totals, "pair").select("block", F.col("place").cast("int").alias("place"), "holders", "best")
    shape = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string, groups_sha256 string"
    return aligned.drop("pairs", "holders").groupBy("block").cogroup(known.groupBy("block")).applyInArrow(_weigh, shape)
