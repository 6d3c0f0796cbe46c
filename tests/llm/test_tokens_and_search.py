"""Byte pairs, token alignment and ranked search against plain versions, on small rows with odd cases."""

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import pytest
import sentencepiece
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stepframe.llm import byte_pairs, lexical_search, token_alignment

#: Columns whose names the operators use themselves.
DOCS = "doc_id long, text string, ids string, score string, id string, block string, search string"
PARTS = ["the", " the", "ing", "a", "ab", " ", "  ", "\n", "\t", "é", "ß", "漢字", "😀", "'s", "'LL", "12", "٣", "_", "-=", "=-", "\x00", "\x85", "<|endoftext|>", "<s>", "ꟛ"]


def documents(spark, texts, ids=None):
    return spark.createDataFrame([(k, t, "a", "b", "c", "d", "e") for k, t in zip(ids or range(len(texts)), texts)], DOCS)


def mixed(draw, most):
    return "".join(draw.choices(PARTS, k=draw.randint(0, most)))


@pytest.fixture(scope="module")
def library():
    """The tiktoken library with the same vocabulary."""
    return tiktoken.Encoding("same", pat_str=byte_pairs.SPLIT, mergeable_ranks=byte_pairs.read_ranks(byte_pairs.ranks_path()), special_tokens={})


def test_byte_pairs_match_the_tiktoken_library(library):
    draw = random.Random(4)
    texts = [mixed(draw, 40) for _ in range(1500)] + ["".join(draw.choices("abcdeinrst", k=draw.randint(1, 60))) for _ in range(1500)]
    texts += ["a" * 70_001, "-=" * 40_000 + "=-" * 9, "".join(draw.choices("aeinrst", k=200_000)), " " * 50_000 + "x", "word " * 1_000_000, ""]
    pairs = byte_pairs.byte_pairs(byte_pairs.ranks_path())
    found = pairs.encode(texts)
    assert found.to_pylist() == [library.encode_ordinary(t) for t in texts]
    assert pairs.decode(found).to_pylist() == [t.encode() for t in texts]


def test_a_token_can_let_a_lower_rank_through():
    ranks = {bytes([b]): b for b in range(256)} | {w: 256 + k for k, w in enumerate((b"abc", b"bab", b"ab", b"aba", b"abab", b"cab"))}
    own, theirs = byte_pairs.BytePairs(ranks), tiktoken.Encoding("small", pat_str=byte_pairs.SPLIT, mergeable_ranks=ranks, special_tokens={})
    draw = random.Random(6)
    texts = ["".join(draw.choices("abc", k=draw.randint(1, 30))) for _ in range(3000)]
    assert own.encode(texts).to_pylist() == [theirs.encode_ordinary(t) for t in texts]


def test_encoded_and_decoded_columns(spark, library):
    docs = documents(spark, ["A text, twice.", "A text, twice.", None, "", "<|endoftext|> is text"])
    rows = docs.select("text", byte_pairs.encoded(F.col("text")).alias("ids")).withColumn("back", byte_pairs.decoded(F.col("ids"))).collect()
    assert [r.ids for r in rows] == [library.encode_ordinary(r.text or "") for r in rows]
    assert [bytes(r.back).decode() for r in rows] == [r.text or "" for r in rows]
    cut = spark.createDataFrame([([220, 15],), (None,), ([],)], "ids array<int>").select(byte_pairs.decoded(F.col("ids")).alias("back"))
    assert [bytes(r.back) for r in cut.collect()] == [b" 0", b"", b""]
    assert documents(spark, []).select(byte_pairs.encoded(F.col("text"))).count() == 0


def plain_alignment(texts):
    """Links and groups of every text, token by token."""
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    spelled = {rank: token for token, rank in byte_pairs.read_ranks(byte_pairs.ranks_path()).items()}
    piece = lambda k: bytes([int(second.id_to_piece(k)[3:5], 16)]) if second.is_byte(k) else second.id_to_piece(k).replace("▁", " ").encode()
    for text in texts:
        a = [(k, spelled[k]) for k in first.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(k, piece(k)) for k in second.encode(text or "")]
        if not text or any(b"".join(x for _, x in side) != (" " + text).encode() for side in (a, b)):
            yield 0, 0, [], ""
            continue
        ranges = [[(k, sum(len(x) for _, x in side[:n]), sum(len(x) for _, x in side[: n + 1])) for n, (k, _) in enumerate(side)] for side in (a, b)]
        links = [(i, j) for i, s, e in ranges[0] for j, t, f in ranges[1] if max(s, t) < min(e, f)]
        cuts = sorted({e for *_, e in ranges[0]} & {e for *_, e in ranges[1]})
        group = lambda side, s, e: ",".join(str(k) for k, _, end in side if s < end <= e)
        yield len(a), len(b), links, ";".join("|".join(group(side, s, e) for side in ranges) for s, e in zip([0, *cuts], cuts))


def test_alignment_matches_brute_force(spark):
    draw = random.Random(8)
    texts = [mixed(draw, 25) for _ in range(60)] + ["the same text twice"] * 2 + [None, "", "a▁b", " ", "unaligned tokenization of words", "漢" * 300]
    plain = list(plain_alignment(texts))
    held = Counter(link for *_, links, _ in plain for link in set(links))
    most = defaultdict(int)
    for (a, _), n in held.items():
        most[a] = max(most[a], n)
    found = token_alignment.align_tokens(documents(spark, texts).repartition(3), with_groups=True)
    found = {r.doc_id: r for r in found.collect()}
    assert len(found) == len(texts) and plain[texts.index("a▁b")][0] == 0
    for k, (n_a, n_b, links, groups) in enumerate(plain):
        r = found[k]
        assert (r.n_a, r.n_b, r.n_links, r.groups or "") == (n_a, n_b, len(links), groups), texts[k]
        assert r.n_groups == (groups.count(";") + 1 if groups else 0)
        assert r.groups_sha256 == (hashlib.sha256(groups.encode()).hexdigest() if groups else "")
        assert (r.n_best, r.count_sum) == (sum(held[x] == most[x[0]] for x in links), sum(held[x] for x in links))
    assert token_alignment.align_tokens(documents(spark, [])).count() == 0


def plain_ranking(docs, searches, top):
    split = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    terms = lambda t: split.findall(re.sub("[A-Z]", lambda m: m.group().lower(), t or ""))
    held = [(k, Counter(terms(t))) for k, t in docs if terms(t)]
    n, total = len(held), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    for item, text in searches:
        scores = []
        for k, c in held:
            m = 100 - 25 + 25 * sum(c.values()) * n // total
            s = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text) if t in c)
            scores += [(-s, k is None, k)] if s > 0 else []
        yield from ((item, rank, k, -s) for rank, (s, _, k) in enumerate(sorted(scores)[:top], 1))


def test_ranked_search_matches_brute_force(spark, monkeypatch):
    draw = random.Random(9)
    words = ["de", "la", "Año", "año", "x1", "Zebra", "漢字", "naïve", *(f"w{k}" for k in range(60))]
    text = lambda most: " ,.\n"[draw.randrange(4)].join(draw.choices(words, [60 / (k + 1) for k in range(len(words))], k=draw.randint(0, most)))
    docs = [(k, text(60)) for k in range(300)] + [(400, "zebra " * 30_000), (401, None), (402, ""), (403, " — "), (None, "Zebra x1"), (500, "zebra x1"), (500, "zebra x1")]
    searches = [(k, text(12)) for k in range(12)] + [(20, None), (21, "unheard-of"), (22, "zebra ZEBRA x1"), (23, "")]
    monkeypatch.setattr(lexical_search, "BLOCK_DOCS", 40)
    monkeypatch.setattr(lexical_search, "PASS_SEARCHES", 7)
    frame = documents(spark, [t for _, t in docs], [k for k, _ in docs]).repartition(3)
    asked = spark.createDataFrame(searches, "item_id int, text string")
    found = lexical_search.ranked_search(frame, asked, top=9)
    order = lambda r: (r[0], r[1])
    assert sorted(map(tuple, found.collect()), key=order) == sorted(plain_ranking(docs, searches, 9), key=order)
    assert lexical_search.ranked_search(frame, asked.limit(0)).count() == 0
    assert lexical_search.ranked_search(frame.limit(0), asked).count() == 0
