"""Language, main text, personal data, secrets, signatures, packing and archives, on small rows with odd cases.

All names, numbers and keys in the texts are made up for the tests.
"""

import hashlib
import io
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stepframe.llm import language_id, main_text, packing, personal_data, secret_scan, spot_signatures, warc_archive
from stepframe.llm.labelled_pages import labelled_pages

DOCS = "doc_id long, text string, lang string, spans string, id string"


def documents(spark, texts, langs=None):
    return spark.createDataFrame([(k, t, l, "x", "y") for k, (t, l) in enumerate(zip(texts, langs or [None] * len(texts)))], DOCS)


def prose(draw, letters, words):
    return " ".join("".join(draw.choices(letters, k=draw.randint(2, 8))) for _ in range(words))


def test_language_on_held_out_texts(spark):
    draw = random.Random(1)
    letters = {"en": "theandofi", "de": "schüendrß", "fr": "élaqueouxç"}
    rows = [(prose(draw, s, draw.randint(8, 80)), lang) for lang, s in letters.items() for _ in range(120)]
    model = language_id.train(documents(spark, *zip(*rows, (None, "en"), ("unlabelled", None))))
    fresh = [(prose(draw, s, 10), lang) for lang, s in letters.items() for _ in range(40)]
    texts = [t for t, _ in fresh] + [None, "", "12 — 34 !", "the " * 400_000]
    found = language_id.identify(documents(spark, texts).withColumn("score", F.lit("clash")), model)
    found = {r.doc_id: r for r in found.collect()}
    assert sum(found[k].lang_pred == lang for k, (_, lang) in enumerate(fresh)) >= 118
    assert [(found[k].lang_pred, found[k].score, found[k].rejected) for k in (120, 121, 122)] == [("und", 0.0, True)] * 3
    assert found[123].lang_pred == "en" and all(0 <= r.score <= 1 for r in found.values())
    untrained = language_id.identify(documents(spark, ["a"]), language_id.train(documents(spark, ["a"])))
    assert untrained.first().lang_pred == "und"


def test_unlearned_languages_are_rejected_and_mixed_known_ones_stay():
    draw = random.Random(3)
    letters = {"en": "theandofi", "de": "schüendrß", "fr": "élaqueouxç"}
    rows = [(prose(draw, s, draw.randint(20, 80)), lang) for lang, s in letters.items() for _ in range(120)]
    draw.shuffle(rows)
    model = language_id.fit(*map(list, zip(*rows)))
    rejected = lambda texts: sum(model.predict(t)[2] for t in texts)
    assert rejected(" ".join(prose(draw, s, 20) for s in letters.values()) for _ in range(100)) <= 1
    assert rejected(prose(draw, "zwyłkobęjn", 40) for _ in range(100)) >= 99
    assert rejected(prose(draw, "qwrtzpsdfghjklxcvbnm", 40) for _ in range(100)) >= 99


def test_short_and_repetitive_texts_in_known_languages_stay():
    draw = random.Random(5)
    letters = {"en": "theandofi", "de": "schüendrß", "fr": "élaqueouxç"}
    rows = [(prose(draw, s, draw.randint(20, 80)), lang) for lang, s in letters.items() for _ in range(120)]
    draw.shuffle(rows)
    model = language_id.fit(*map(list, zip(*rows)))
    short = [prose(draw, s, 2) + " id 4711-x9" for s in letters.values() for _ in range(100)]
    repeated = [(prose(draw, s, 1) + " ") * 200 for s in letters.values() for _ in range(100)]
    assert sum(model.predict(t)[2] for t in short + repeated) <= 3
    assert [model.predict(t) for t in ("½ ² ① Ⅷ", "12 _")] == [("und", 0.0, True)] * 2


def test_copies_do_not_fill_the_training_sample(spark):
    draw = random.Random(6)
    rows = [("the same text " * 3, "en")] * 900 + [(prose(draw, "theandofi", 20), "en") for _ in range(60)] + [(prose(draw, "schüendrß", 20), "de") for _ in range(60)]
    model = language_id.train(documents(spark, *zip(*rows)), per_language=2000)
    assert [model.predict(prose(draw, s, 20))[0] for s in ("theandofi", "schüendrß")] == ["en", "de"]


def test_main_text_of_unseen_pages():
    model = main_text.default_model()
    right = total = 0
    for page in labelled_pages(80, seed=77):
        own = main_text.blocks(page)
        right += sum((b.main == "1") == bool(y) for b, y in zip(own, model.labels([b.features for b in own])))
        total += len(own)
    assert right >= 0.98 * total


def test_main_text_of_odd_pages(spark):
    page = """<!DOCTYPE html><title>T</title><script>var a = "</p><p>no";</script><body class='x"y'><nav><a href="/">Home</a></nav>
    <!-- <p>hidden</p> --><article><h1>A &amp; B</h1><p>One&nbsp;<b>two</b>\n three.<br><p>4 < 5 &eacute;<div class="ad">Buy this now.</div>
    <section class="comments"><p>I liked it very much.</p></section></article><footer>&copy; Someone. All rights.</footer>"""
    html = [page, None, "", "<p", "<div " * 50_000, "<div>" * 20_000 + "deep", "<article><p>" + "word " * 100_000]
    rows = spark.createDataFrame(list(enumerate(html)), "page_id long, html string").withColumn("text", F.lit("clash"))
    found = {r.page_id: r.text for r in main_text.extract_main_text(rows).collect()}
    assert found[0] == "A & B\nOne two three.\n4 < 5 é"
    assert found[1] == found[2] == "" and found[6] == " ".join(["word"] * 100_000)
    assert main_text.extract_main_text(rows.limit(0)).count() == 0


def test_viterbi_finds_the_best_labelling():
    draw = random.Random(3)
    for _ in range(50):
        names = [f"f{k}" for k in range(6)]
        model = main_text.MainTextModel({n: draw.gauss(0, 1) for n in names}, tuple(tuple(draw.gauss(0, 1) for _ in "ab") for _ in "ab"), 0.1)
        chain = [tuple(draw.sample(names, 2)) for _ in range(7)]

        def value(labels):
            own = sum(model.bias + sum(model.weights[f] for f in b) for b, y in zip(chain, labels) if y)
            return own + sum(model.steps[a][b] for a, b in zip(labels, labels[1:]))

        best = max(([n >> k & 1 for k in range(7)] for n in range(128)), key=value)
        assert value(model.labels(chain)) == pytest.approx(value(best))


def spans_by_python(text, patterns):
    found = [(m.start(), rank, kind, m.end()) for rank, (kind, pattern, fits) in enumerate(patterns) for m in re.finditer(pattern, text) if fits(m)]
    return sorted(found)


def luhn(digits):
    return sum(sum(divmod(2 * int(d), 10)) if k % 2 else int(d) for k, d in enumerate(reversed(digits))) % 10 == 0


digits_of = lambda m: re.sub("[^0-9]", "", m[0])
PERSONAL = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
    ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits_of(m)) <= 19 and luhn(digits_of(m))),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits_of(m)) <= 15),
]
SECRETS = [
    ("assign", r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[1]) >= 6),
    ("access", r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
    ("hex", r"[0-9a-f]+", lambda m: len(m[0]) >= 24),
]


def test_known_personal_data_matches_the_plain_patterns(spark):
    draw = random.Random(5)
    pieces = ["a@b.co", "a@b.c_d@e.fg", "@", "x.y@z", ".", "..", "1.2.3.4", "300.1.1.1", "007.08.9.10", "4111 1111 1111 1111", "4111-1111-1111-1111", "+", "+1 (555) 010-0000", "0", "12", " ", "-", "é", "😀", "(", ")", "+4912345678901234567"]
    texts = ["".join(draw.choices(pieces, k=draw.randint(1, 14))) for _ in range(400)]
    texts += [None, "", "1." * 60_000, "1 " * 60_000, "a" * 200_000 + "@", "a@" + "b." * 60_000 + "c", "+" + "1 " * 50_000]
    rows = personal_data.find_personal_data(documents(spark, texts)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.id] or ""
        if len(text) < 1000:
            assert [tuple(s) for s in r.base] == spans_by_python(text, PERSONAL), text
        assert {tuple(s) for s in r.base} <= {tuple(s) for s in r.spans}
    assert len(next(r for r in rows if r.id == 405).base) == 1


def test_trees_add_personal_numbers_and_leave_others(spark):
    texts = ["Please call me at 555 010 0199 today", "mail jane (at) example (dot) org", "my order 5550100199 is late", "in 2019-04-12 at noon", "the 1234567812345678 of"]
    found = {r.id: [(s.start, s.end) for s in r.spans] for r in personal_data.find_personal_data(documents(spark, texts)).collect()}
    assert found == {0: [(18, 30)], 1: [(5, 32)], 2: [], 3: [], 4: []}


def test_known_secrets_match_the_plain_patterns(spark):
    draw = random.Random(6)
    pieces = ["Password", "token", "api_key", "APIKEY", "ſecret", "secret", " = ", ":", '"', "'", "abc", "deadbeef", "0123456789ab", "AKIA", "ABCDEFGHIJKLMNOP", "é", "😀", " ", "\n", "--", "x9/+"]
    texts = ["".join(draw.choices(pieces, k=draw.randint(1, 12))) for _ in range(400)] + [None, "", "f" * 300_000]
    for r in secret_scan.find_secrets(documents(spark, texts)).collect():
        assert [tuple(s) for s in r.base] == spans_by_python(texts[r.id] or "", SECRETS)


def test_random_tokens_are_told_from_words(spark):
    draw = random.Random(7)
    key = lambda: "".join(draw.choices(secret_scan.ALPHABETS[5], k=40))
    words = lambda: "-".join(prose(draw, "etaoinshrdlu", 1) for _ in range(8)).ljust(20, "a")
    texts = [f"we use {key()} here" for _ in range(150)] + [f"see {words()} there" for _ in range(300)] + ["=" * 50, "9" * 40]
    found = {r.id: len(r.spans) for r in secret_scan.find_secrets(documents(spark, texts)).collect()}
    assert sum(found[k] > 0 for k in range(150)) >= 120
    assert sum(found[k] > 0 for k in range(150, len(texts))) <= 8


def test_signatures_survive_edits(spark):
    draw = random.Random(8)
    text = " ".join(draw.choice(["the", "of", "la", prose(draw, "abcdefgh", 1) + "word"]) for _ in range(400))
    texts = [text, text[: len(text) * 3 // 4] + " the other ending words", prose(draw, "mnopqrst", 300), None, "", text.upper(), "a | b | longer | cells"]
    rows = documents(spark, texts).select("doc_id", spot_signatures.fingerprint(F.col("text")).alias("p"))
    pairs = rows.crossJoin(rows.toDF("other", "q")).select("doc_id", "other", spot_signatures.likeness(F.col("p"), F.col("q")).alias("near"), spot_signatures.likeness(F.col("p"), F.col("q"), 0.8).alias("high"))
    near = {(r.doc_id, r.other): (r.near, r.high) for r in pairs.collect()}
    assert near[0, 1][0] > 0.6 and near[0, 2] == (0, 0) and near[0, 5] == (1, 1) and near[3, 4] == (1, 1)
    assert all(high == (value if value >= 0.8 else 0) for value, high in near.values())


def test_near_copies_match_brute_force(spark):
    draw = random.Random(18)
    sets = [[1], [1, 2, 3, 4], [1, 2, 3, 4, 5], [1, 2, 3, 4], [7, 8]]
    for group in range(12):
        base = draw.sample(range(1000 * group, 1000 * group + 900), draw.randint(4, 60)) + [-1, -2]
        for _ in range(draw.choice([1, 3, 25])):
            base = base[draw.randint(0, len(base) // 5) :] + draw.sample(range(10**6), draw.randint(0, len(base) // 5))
            sets.append(sorted(set(base)))
    draw.shuffle(sets)
    alike = lambda a, b: len(a & b) / len(a | b) >= 0.8
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if alike(set(sets[a]), set(sets[b])):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    rows = spark.createDataFrame(list(enumerate(sets)), "doc_id long, fingerprint array<int>")
    found = spot_signatures.near_copies(rows)
    assert {r.doc_id: r.component for r in found.collect()} == dict(enumerate(group))
    assert 20 < len(set(group)) < len(sets) - 20
    assert spot_signatures.near_copies(rows.limit(0)).count() == 0


def test_versions_of_one_text_are_not_all_compared(spark, monkeypatch):
    draw = random.Random(19)
    fresh = iter(range(1000, 10**6))
    sets = [{*range(26), *(next(fresh) for _ in range(4))} for _ in range(200)]  # too unlike each other
    for _ in range(200):
        edits = draw.randint(1, 5)
        sets.append({*draw.sample(range(100, 125), 25 - edits), *(draw.choice([next(fresh), draw.randint(200, 230)]) for _ in range(edits))})
    alike = np.array([[len(a & b) / len(a | b) >= 0.8 for b in sets] for a in sets])
    group = np.arange(len(sets))
    for _ in sets:
        group = np.where(alike, group, len(sets)).min(axis=1)
    compared, likeness = spark.sparkContext.accumulator(0), spot_signatures.likeness
    count = F.udf(lambda size: compared.add(1) or True, "boolean")
    monkeypatch.setattr(spot_signatures, "likeness", lambda a, b, least: F.when(count(F.size(a)), likeness(a, b, least)))
    rows = spark.createDataFrame([(k, sorted(s)) for k, s in enumerate(sets)], "doc_id long, fingerprint array<int>")
    found = {r.doc_id: r.component for r in spot_signatures.near_copies(rows).collect()}
    assert found == dict(enumerate(group.tolist()))
    assert len(sets) < compared.value < 20 * len(sets)


def test_cuts_are_the_cheapest():
    draw = random.Random(9)
    for _ in range(100):
        places = np.array([0, *np.cumsum([draw.randint(1, 9) for _ in range(9)])])
        costs = np.array([0, *(draw.randint(0, 9) for _ in range(8)), 0])
        price = lambda cuts: sum(12 - (b - a) + costs[places.tolist().index(b)] if b - a <= 12 else 10**6 for a, b in zip(cuts, cuts[1:]))
        ways = ([0, *(int(p) for k, p in enumerate(places[1:-1]) if n >> k & 1), int(places[-1])] for n in range(256))
        assert price(packing.best_cuts(places, costs, 12)) == min(map(price, ways))


def test_packed_pieces_hold_every_token(spark):
    draw = random.Random(10)
    texts = [None, "", " ", "One. Two! <|endoftext|> é😀", "<|endoftext|><|endoftext|>\n a", "x" * 5000, *(prose(draw, "etaoin.", draw.randint(1, 900)) for _ in range(60)), prose(draw, "abc", 400_000)]
    rows = packing.pack(documents(spark, texts).repartition(3)).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    own, filled = {}, {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
        own.setdefault(r.doc_id, []).append(r)
    assert max(filled.values()) <= 1024 and sum(filled.values()) > 0.97 * 1024 * len(filled)
    for k, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        at = 0
        for r in sorted(own[k], key=lambda r: r.start):
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(ids[at : at + r.length].tobytes()))
            at += r.length
        assert at == len(ids)
    assert packing.pack(documents(spark, texts).limit(0)).count() == 0


def test_archives_round_trip(spark):
    draw = random.Random(12)
    pages = [prose(draw, "<>/pdiv ", draw.randint(20, 200)) for _ in range(80)]
    html = [*pages, pages[3], pages[3], None, "", "short", "short", "é\r\n\r\n" * 50, "x" * 3_000_000]
    urls = ["http://example.com/é x\r\n", None, *(f"http://example.com/{k}" for k in range(2, len(html)))]
    rows = spark.createDataFrame(list(zip(range(len(html)), urls, html)), "page_id long, url string, html string").repartition(3)
    archives = warc_archive.write_archives(rows)
    found = {r.page_id: r for r in warc_archive.read_archives(archives).collect()}
    assert sum(r.records for r in archives.collect()) == len(found) == len(html)
    for k, text in enumerate(html):
        payload, r = (text or "").encode(), found[k]
        first = html.index(text) if len(payload) >= 100 else k
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (r.record_type, r.refers_to, r.payload) == (("response", None, payload) if first == k else ("revisit", first, None))
    assert found[0].url == "http://example.com/%C3%A9%20x%0D%0A" and found[1].url is None
    assert warc_archive.read_archives(warc_archive.write_archives(rows.limit(0))).count() == 0


def test_damaged_archives_are_refused():
    payload = b"hello " * 40
    record = warc_archive.build_record(1, "http://example.com", payload, hashlib.sha256(payload).hexdigest())
    out = io.BytesIO()
    warc_archive.write_archive(out, [record, record], b"")
    assert list(warc_archive.read_archive(io.BytesIO(out.getvalue()))) == [record, record]
    with pytest.raises(ValueError, match="cut off"):
        list(warc_archive.read_archive(io.BytesIO(out.getvalue()[:-5])))
    for wrong in (record[:-6] + b"\r\n\r\n", record.replace(b"hello", b"jello", 1), record.replace(b"WARC/1.1", b"WARC/9.9"), record.replace(b"WARC-Type:", b"WARC-Type")):
        with pytest.raises(ValueError):
            warc_archive.parse_record(wrong)
