"""Exact copies, near duplicates, components and the source mix, on small rows with odd cases."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from stepframe.llm.common import row_in_file
from stepframe.llm.components import connected_components
from stepframe.llm.exact_copies import copy_groups, drop_copies
from stepframe.llm.simhash import drop_near_duplicates, near_duplicate_groups, near_links
from stepframe.llm.source_mix import mix_sources, source_targets, take_mix

#: Columns whose names the operators use themselves.
DOCS = "doc_id long, text string, source string, component string, kept string, id string"


def documents(spark, texts, sources=None):
    sources = sources or [None] * len(texts)
    return spark.createDataFrame([(k, t, s, "x", "y", "z") for k, (t, s) in enumerate(zip(texts, sources))], DOCS)


def smallest_reachable(nodes, links):
    least = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def test_components_match_brute_force(spark):
    draw = random.Random(1)
    links = [(k, k + 1) for k in range(100, 140)] + [(7, k) for k in range(200, 260)] + [(draw.randrange(300, 400), draw.randrange(300, 400)) for _ in range(60)]
    links += [(5, 5), (139, 100)]
    want = smallest_reachable({n for x in links for n in x}, links)
    frame = spark.createDataFrame(links + [(None, 3), (4, None)], "a long, b long")
    found = {r.node: r.component for r in connected_components(frame, "a", "b").collect()}
    assert found == {n: c for n, c in want.items() if n != 5}
    assert connected_components(frame.limit(0), "a", "b").count() == 0


def test_exact_copies(spark):
    texts = ["a b", None, "a \t\nb", "", "a  b", "c", "x" * 300 + "1", "x" * 300 + "2", " a b", "x" * 300 + "1", "é b", "é b"]
    rows = {r.id: r for r in copy_groups(documents(spark, texts)).collect()}
    assert {k: (r.keep_id, r.group_size) for k, r in rows.items()} == {
        0: (0, 3), 1: (1, 2), 2: (0, 3), 3: (1, 2), 4: (0, 3), 5: (5, 1), 6: (6, 2), 7: (7, 1), 8: (8, 1), 9: (6, 2), 10: (10, 1), 11: (11, 1),
    }
    assert all(r.kept == (r.id == r.keep_id) for r in rows.values())
    assert all(r.text_sha256 for r in copy_groups(documents(spark, texts), digest_all=True).collect())
    left = drop_copies(documents(spark, texts))
    assert left.columns == ["doc_id", "text", "source", "component", "kept", "id"]
    assert sorted(r.doc_id for r in left.collect()) == [0, 1, 5, 6, 7, 8, 10, 11]
    repeated = copy_groups(documents(spark, ["q", "q"]).withColumn("doc_id", F.lit(3))).collect()
    assert [(r.keep_id, r.group_size, r.kept) for r in repeated] == [(3, 2, True)] * 2
    assert copy_groups(documents(spark, texts).limit(0)).count() == 0


def plain_fingerprint(text):
    words = [w for w in "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").translate(dict.fromkeys(range(9, 14), " ")).split(" ") if w]
    grams = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_brute_force(spark):
    draw = random.Random(2)
    words = ["".join(draw.choices("abcdeÉßü", k=5)) for _ in range(300)]
    texts = [None, "", " \n", "One", "one two", "ONE  two"]
    for _ in range(25):
        base = draw.choices(words, k=draw.randint(30, 400))
        texts.append(" ".join(base))
        for _ in range(draw.randint(0, 5)):
            base[draw.randrange(len(base))] = draw.choice(words)
            texts.append("\t".join(base))
    prints = [plain_fingerprint(t) for t in texts]
    near = [(a, b) for a in range(len(texts)) for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= 3]
    want = smallest_reachable(range(len(texts)), near)
    rows = near_duplicate_groups(documents(spark, texts)).collect()
    assert {r.id: (r.fp % (1 << 64), r.component) for r in rows} == {k: (prints[k], want[k]) for k in want}
    assert len(set(want.values())) < len(texts) - 10
    assert sorted(r.doc_id for r in drop_near_duplicates(documents(spark, texts)).collect()) == sorted(set(want.values()))
    assert near_duplicate_groups(documents(spark, texts).limit(0)).count() == 0


@pytest.mark.parametrize("free_bits", [12, 40])
def test_links_join_dense_groups(spark, free_bits):
    """Thousands of values that differ in few places share their keys; the links still join what is within three bits."""
    draw = np.random.default_rng(free_bits)
    dense = draw.integers(0, 1 << min(free_bits, 14), 6000) << 3 if free_bits == 12 else draw.integers(0, 1 << 62, 300)
    spread = np.concatenate([dense, dense[:200] ^ (1 << 50), dense[:200] ^ (7 << 20)])
    values = sorted({int(v) for v in spread})
    links = [(r.a, r.b) for r in near_links(spark.createDataFrame([(v,) for v in values], "fp long")).collect()]
    assert all(0 < (a ^ b).bit_count() <= 3 for a, b in links)
    array = np.array(values, np.uint64)
    group = {v: v for v in values}

    def top(v):
        while group[v] != v:
            v = group[v]
        return v

    for a, b in links:
        a, b = top(a), top(b)
        group[max(a, b)] = min(a, b)
    tops = np.array([top(v) for v in values])
    for k, v in enumerate(array):
        assert (tops[np.bitwise_count(array ^ v) <= 3] == tops[k]).all()


def test_targets_share_the_excess(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 1000), ("d", 0), (None, 300)], "source string, source_size long")
    found = {r.source: r.target for r in source_targets(sizes).collect()}
    assert sum(found.values()) == pytest.approx(1.5 * 2310)
    level = (1.5 * 2310 - 20 - 600) / 3  # a and the null source are at their limits, d is empty, b and c have weights 1 and 2
    assert found["a"] == 20 and found[None] == pytest.approx(600) and found["d"] == 0
    assert found["b"] == pytest.approx(level) and found["c"] == pytest.approx(2 * level)


def test_mix_comes_near_its_targets(spark):
    draw = random.Random(4)
    texts = [" ".join(["w"] * draw.randint(0, 60)) for _ in range(900)] + [None, "", "\n"]
    sources = [draw.choice(["a", "a", "a", "b", None]) for _ in texts]
    docs = documents(spark, texts, sources)
    rows = mix_sources(docs).collect()
    taken, target = defaultdict(int), {}
    for r in rows:
        assert r.size == len((texts[r.id] or "").split()) and 0 <= r.copies <= 2
        taken[r.source] += r.size * r.copies
        target[r.source] = r.target
    assert all(abs(taken[s] - t) <= 0.02 * t for s, t in target.items())
    again = {r.id: r.copies for r in mix_sources(docs.repartition(5)).collect()}
    assert again == {r.id: r.copies for r in rows}
    assert Counter(r.doc_id for r in take_mix(docs).collect()) == Counter({k: n for k, n in again.items() if n})
    assert mix_sources(docs.limit(0)).count() == 0 and mix_sources(docs.where("text is null")).collect()[0].copies >= 0


def test_mix_takes_rows_whose_ids_are_null_or_repeated(spark):
    texts = [f"w{k} " * (k % 7 + 1) for k in range(60)]
    docs = documents(spark, texts).withColumn("doc_id", F.when(F.col("doc_id") < 20, F.lit(5)).when(F.col("doc_id") >= 40, F.col("doc_id")))
    taken = Counter(r.text for r in take_mix(docs).collect())
    words = sum(len(t.split()) * n for t, n in taken.items())
    assert set(taken) == set(texts) and max(taken.values()) <= 2
    assert words == pytest.approx(1.5 * sum(len(t.split()) for t in texts), rel=0.03)


@pytest.mark.parametrize("drop", [drop_copies, drop_near_duplicates])
def test_one_row_of_equal_texts_stays_whatever_its_id(spark, drop):
    rows = [(1, "one text"), (1, "one text"), (2, "one text"), (2, "quite another story"), (None, "one text"), (None, "no id here"), (None, "no id here")]
    left = drop(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.text, r.doc_id) for r in left) == [("no id here", None), ("one text", 1), ("quite another story", 2)]


def test_rows_are_told_apart_whatever_the_columns_are_called(spark, tmp_path):
    texts = ["one text that is here twice", "one text  that is here twice", "another text of some words", None, ""]
    rows = documents(spark, texts, ["a"] * 5).withColumn("_row", F.lit(7)).withColumn("_key", F.lit(7)).withColumn("_times", F.lit(7))
    rows.repartition(3).write.parquet(f"{tmp_path}/docs")
    stored = spark.read.parquet(f"{tmp_path}/docs")
    for docs, row in ((rows, None), (stored, row_in_file())):
        for kept in (drop_copies(docs, row=row), drop_near_duplicates(docs, row=row)):
            assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {0, 2, 3}
        taken = Counter(r.doc_id for r in take_mix(docs, share=1.0, row=row).collect())
        assert taken == dict.fromkeys(range(5), 1)
