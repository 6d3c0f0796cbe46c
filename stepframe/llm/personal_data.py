"""Personal data in texts: known formats, and further numbers and addresses selected by boosted trees.

Generators with a high recall propose spans that may overlap: groups of digits with loose and with strict separators,
and spelled-out mail addresses. Each span has features of its format and of the words before it. Trees boosted on made-up
labelled phrases score the spans, and a threshold calibrated on phrases that training leaves out selects them. All work
on the texts is done by native column expressions.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import boosted_trees
from .common import text_of

KINDS = ("email", "ip", "card", "phone")
#: Patterns of the known formats. Possessive repeats and the checks before a match keep long runs linear.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: Patterns of the generators.
LOOSE = r"(?<![0-9A-Za-z])\(?[0-9](?:[\x20()./-]{0,2}[0-9]){6,18}(?![0-9A-Za-z])"
STRICT = r"(?<![0-9A-Za-z.-])[0-9]{2,4}(?:[.-][0-9]{2,4}){1,4}(?![0-9A-Za-z])"
SPELLED = r"[A-Za-z0-9._-]{1,64}\x20?[(\[]at[)\]]\x20?[A-Za-z0-9-]{1,63}(?:(?:\.|\x20?[(\[]dot[)\]]\x20?)[A-Za-z0-9-]{1,63}){1,4}"
BEFORE = 24
CONTEXTS = {
    "phone_words": r"phone|tel|call|fax|mobil|cell|whatsapp|sms|t[eé]l[eé]f|reach me|my number",
    "card_words": r"card|visa|master|amex|karte|carte|tarjeta|iban|account|konto|compte|cuenta",
    "id_words": r"ssn|social security|passport|licen[cs]e no|born|birth|tax id|dni",
    "other_words": r"order|invoice|isbn|issn|version|page|total|ref|price|\bid\b|lot|tracking|section|code|serial|part|item|ticket|[#$€£=/]",
}
#: Made-up phrases with a span between bars, in which # stands for any digit. 1: personal, 0: not, 2: if its checksum is right.
PHRASES = [
    (1, "call me at |### ### ####|"), (1, "phone: |(###) ###-####|"), (1, "tel |###.###.####|"), (1, "mobile |### ### ###|"),
    (1, "fax |##-###-####|"), (1, "my number is |###-###-####|"), (1, "SSN |###-##-####|"), (1, "social security no |### ## ####|"),
    (1, "Telefon |0### #######|"), (1, "téléphone |0# ## ## ## ##|"), (1, "teléfono |### ### ###|"), (1, "whatsapp |##########|"),
    (1, "visa |#### #### #### ####|"), (1, "card number |################|"), (1, "account |##############|"), (1, "passport |########|"),
    (1, "born |##.##.19##|"), (1, "write to |jo.doe (at) example.com|"), (1, "mail |jane [at] example [dot] org|"), (1, "or |(###) ###-####|"),
    (2, "and then |################| of"), (2, "was |#### #### #### ####| in"), (2, "the |###############| on"),
    (0, "order |##########|"), (0, "invoice |###-####-###|"), (0, "isbn |###-#-##-######-#|"), (0, "version |##.##.####|"), (0, "on |20##-##-##| at"),
    (0, "total |### ### ###|"), (0, "ref |##########|"), (0, "between |19## - 20##| the"), (0, "page |###-####|"), (0, "id |###############|"),
    (0, "a population of |#.###.###| and"), (0, "price |###.###.###|"), (0, "section |##.##.##.##|"), (0, "lot |#######|"),
    (0, "tracking |############|"), (0, "serial |###-###-####|"), (0, "and |########| of"), (0, "the |##########| was"), (0, "since |##/##/20##| it"),
    (0, "item |### ### ####|"), (0, "to |###.###| from"), (0, "was |##-##| in"), (0, "about |### ####| of"),
]
COPIES = 24


def luhn(digits: Column) -> Column:
    """Whether the last digit of a text of digits is its Luhn check digit."""
    doubled = lambda d, k: F.when(k % 2 == 1, d * 2 - F.when(d > 4, 9).otherwise(0)).otherwise(d)
    values = F.transform(F.split(F.reverse(digits), ""), lambda c, k: doubled(F.coalesce(c.try_cast("int"), F.lit(0)), k))
    return F.aggregate(values, F.lit(0), lambda a, x: a + x) % 10 == 0


def _features(found: Column, before: Column) -> dict[str, Column]:
    digits = F.regexp_replace(found, "[^0-9]", "")
    number = lambda c: c.cast("int")
    plain = {
        "digits": F.length(digits), "groups": F.regexp_count(found, F.lit("[0-9]+")), "dashes": F.regexp_count(found, F.lit("-")),
        "dots": F.regexp_count(found, F.lit(r"\.")), "bracket": number(found.contains("(")), "slash": number(found.contains("/")),
        "checksum": number(luhn(digits)), "year": number(found.rlike(r"(?<![0-9])(?:19|20)[0-9]{2}(?![0-9])")), "letters": number(found.rlike("[A-Za-z]")),
    }
    return plain | {name: number(F.lower(before).rlike(words)) for name, words in CONTEXTS.items()}


def labelled_spans(spark: SparkSession) -> DataFrame:
    """(label, found, before): the phrases, each several times with other digits."""
    phrases = F.array(*(F.struct(F.lit(label).alias("label"), F.lit(text).alias("text")) for label, text in PHRASES))
    rows = spark.range(COPIES, numPartitions=1).select("id", F.posexplode(phrases).alias("n", "phrase"))
    digit = lambda c, k: F.when(c == "#", F.pmod(F.xxhash64("id", "n", k), F.lit(10)).cast("string")).otherwise(c)
    parts = F.split(F.array_join(F.transform(F.split("phrase.text", ""), digit), ""), r"\|")
    rows = rows.select("id", "n", F.col("phrase.label").alias("label"), parts[1].alias("found"), parts[0].alias("before"))
    right = luhn(F.regexp_replace("found", "[^0-9]", "")).cast("int")
    return rows.withColumn("label", F.when(F.col("label") == 2, right).otherwise(F.col("label")))


def selector(spark: SparkSession, precision: float = 0.98) -> tuple[list, float]:
    """Boosted trees and the lowest score from which ``precision`` of the phrases left out of training are personal."""
    rows = labelled_spans(spark)
    features = _features(F.col("found"), F.col("before"))
    held = (F.col("id") % 3 == 0).alias("held")
    table = np.array([tuple(r) for r in rows.select("label", held.cast("int"), *(c.alias(n) for n, c in features.items())).collect()], float)
    names, learn = list(features), table[:, 1] == 0
    trees = boosted_trees.fit(table[learn][:, 2:], names, table[learn, 0])
    score, truth = boosted_trees.scores(trees, table[~learn][:, 2:], names), table[~learn, 0]
    fine = [s for s in np.unique(score) if truth[score >= s].mean() >= precision]
    return trees, float(max(0.0, min(fine, default=np.inf)))


def _placed(text: Column, pattern: str, found: Column) -> Column:
    """The matches ``found`` of ``pattern`` with their places: the text between matches gives the distances."""
    kind = "struct<at:bigint,spans:array<struct<start:bigint,end:bigint,found:string>>>"
    steps = F.zip_with(F.split(text, pattern), found, lambda gap, m: F.struct(F.length(gap).alias("gap"), m.alias("found")))

    def add(done: Column, step: Column) -> Column:
        start = done["at"] + step["gap"]
        end = start + F.length(step["found"])
        span = F.struct(start.alias("start"), end.alias("end"), step["found"].alias("found"))
        return F.when(step["found"].isNull(), done).otherwise(F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans")).cast(kind))

    empty = F.struct(F.lit(0).alias("at"), F.array().alias("spans")).cast(kind)
    return F.when(F.size(found) > 0, F.aggregate(steps, empty, add, lambda done: done["spans"])).otherwise(empty["spans"])


def _right(kind: str) -> Callable[[Column], Column]:
    """Whether a match of a known format is valid."""
    if kind == "email":
        return lambda s: F.lit(True)
    if kind == "ip":
        part = lambda p: F.ltrim(p, F.lit("0"))
        return lambda s: F.forall(F.split(s["found"], r"\."), lambda p: (F.length(part(p)) <= 3) & (F.coalesce(F.substring(part(p), 1, 3).try_cast("int"), F.lit(0)) <= 255))
    digits = lambda s: F.regexp_replace(s["found"], "[^0-9]", "")
    if kind == "phone":
        return lambda s: F.length(digits(s)).between(10, 15)
    return lambda s: F.length(digits(s)).between(14, 19) & luhn(digits(s))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", precision: float = 0.98) -> DataFrame:
    """One row (id, base, spans) per row of ``docs``; both are arrays of (start, rank, kind, end) in code points, end exclusive.

    ``base`` holds mail addresses, IP addresses, card numbers with a right checksum and international phone numbers.
    ``spans`` adds what the trees select among the spans that overlap none of these; of selected spans that overlap each
    other the one with the best score stays. Null and empty texts have no spans, repeated rows have theirs again, other
    columns are ignored, and an empty table gives no rows.
    """
    trees, least = selector(docs.sparkSession, precision)
    text = F.col("text")
    every = lambda pattern, hint=None: F.regexp_extract_all(text, F.lit(pattern), F.lit(0)) if hint is None else F.when(
        text.contains(hint), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    ).otherwise(F.array().cast("array<string>"))
    patterns = {"email": (EMAIL, "@"), "ip": (IP, "."), "card": (CARD, None), "phone": (PHONE, "+"), "loose": (LOOSE, None), "strict": (STRICT, None), "spelled": (SPELLED, "at")}
    rows = docs.select(F.col(id_col).alias("id"), text_of(text_col).alias("text"))
    rows = rows.select("id", "text", *(every(*p).alias(name) for name, p in patterns.items()))
    # most runs of digits are too short for a card: without a longer one the places are not needed
    rows = rows.withColumn("card", F.when(F.exists("card", lambda m: F.length(m) >= 14), F.col("card")).otherwise(F.array().cast("array<string>")))
    rows = rows.select("id", "text", *(_placed(text, p, F.col(name)).alias(name) for name, (p, _) in patterns.items()))

    def span(rank: int, kind: str) -> Callable[[Column], Column]:
        return lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), s["end"].alias("end"))

    base = F.array_sort(F.concat(*(F.transform(F.filter(kind, _right(kind)), span(k, kind)) for k, kind in enumerate(KINDS))))
    meets = lambda a, b: (a["start"] < b["end"]) & (b["start"] < a["end"])
    rows = rows.select("id", "text", base.alias("base"), F.array_distinct(F.concat("loose", "strict", "spelled")).alias("more"))
    rows = rows.withColumn("more", F.filter("more", lambda s: ~F.exists("base", lambda b: meets(s, b))))

    def scored(s: Column) -> Column:
        before = F.substring(text, F.greatest(s["start"] - BEFORE, F.lit(0)).cast("int") + 1, F.least(s["start"], F.lit(BEFORE)).cast("int"))
        score = boosted_trees.score_column(trees, _features(s["found"], before))
        return F.struct(score.alias("score"), s["start"].alias("start"), s["end"].alias("end"))

    rows = rows.select("id", "base", F.filter(F.transform("more", scored), lambda s: s["score"] >= least).alias("more"))
    best = F.filter("more", lambda s: ~F.exists("more", lambda o: meets(s, o) & (F.struct(o["score"], o["end"], o["start"]) > F.struct(s["score"], s["end"], s["start"]))))
    return rows.select("id", "base", F.array_sort(F.concat("base", F.transform(best, span(len(KINDS), "other")))).alias("spans"))
