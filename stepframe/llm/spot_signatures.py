"""Document fingerprints from spot signatures: the content words that follow very common words.

Common words stand all over running text, but hardly in menus and lists, so the chains of content words after them
are spread evenly over a text and survive edits elsewhere. A fingerprint is the set of these chains. Two fingerprints
are compared by the Jaccard likeness of their sets; sets whose sizes alone rule a likeness out are never compared.

Near copies are searched for among fingerprints of like length. Two sets that are alike share one of their rarest
signatures, so only sets that do, in the same or in neighbouring ranges of length, are candidates. Where a signature stands
in a set bounds what the set can share with another one, which settles most candidates without a comparison.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import saved
from .components import connected_components

#: Very common short words of English, German, French and Spanish.
ANCHORS = ("the", "of", "and", "a", "is", "der", "die", "und", "das", "ist", "le", "la", "les", "et", "est", "el", "los", "que", "y", "es")
#: Words of up to three letters or digits that are no anchors, and runs of anchors. Without the former and with one sign for
#: each of the latter, at most one sign stands between two content words, so a chain is found in a few steps.
SHORT = r" (?!(?:%s) )\S{1,3}(?= )" % "|".join(ANCHORS)
RUN = r"(?: (?:%s)(?= ))++" % "|".join(ANCHORS)
#: A chain has up to three content words, which are words of at least four letters or digits.
CHAIN = r"\+(?=((?:(?: \+)? \S{4,}+){1,3}))"
#: Counters in the sketch of how common signatures are.
COUNTERS = 1 << 16


def plain_words(text: Column) -> Column:
    """The words of a text in lower case between single spaces.

    The starts of sentences, lines and table cells get an anchor, so lists without common words have signatures too.
    """
    starts = F.regexp_replace(F.lower(text), r"[.!?|:;\n]+", " the ")
    return F.concat(F.lit(" the "), F.regexp_replace(starts, r"[^\p{L}\p{N}]+", " "), F.lit(" "))


def signatures(words: Column) -> Column:
    """The sorted set of hashed chains of a text from ``plain_words``; null for a text without content words."""
    marked = F.regexp_replace(F.regexp_replace(words, SHORT, ""), RUN, " +")
    chains = F.regexp_extract_all(marked, F.lit(CHAIN), F.lit(1))
    content = lambda chain: F.hash(F.replace(chain, F.lit(" +"), F.lit("")))
    # nullif names its argument once, so the patterns run once over each text
    return F.nullif(F.sort_array(F.array_distinct(F.transform(chains, content))), F.array().cast("array<int>"))


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text as an array of integers, never empty.

    Texts that are equal but for case, punctuation and white space have equal fingerprints. A text without content words
    has one entry for all its words; null counts as empty.
    """
    words = plain_words(F.coalesce(text, F.lit("")))
    return F.coalesce(signatures(words), F.array(F.hash(words)))


def likeness(left: Column, right: Column, least: float = 0.0) -> Column:
    """The Jaccard likeness of two fingerprints, from 0 to 1; 0 for pairs below ``least``.

    The smaller set's share of the larger one bounds the likeness, so pairs of unlike sizes are settled by size.
    """
    small, large = F.least(F.size(left), F.size(right)), F.greatest(F.size(left), F.size(right))
    shared = F.size(F.array_intersect(left, right))
    value = shared / (small + large - shared)
    return F.when((small < large * F.lit(least)) | (value < least), F.lit(0.0)).otherwise(value)


def _commonness(prints: DataFrame) -> DataFrame:
    """One row with about how many sets hold each signature: a list of ``COUNTERS`` numbers, which signatures share by hash."""
    sigs = prints.select(F.explode("print").alias("sig"))
    counted = sigs.groupBy(F.pmod("sig", F.lit(COUNTERS)).cast("long").alias("id")).agg(F.count("*").alias("n"))
    every = prints.sparkSession.range(COUNTERS).join(counted, "id", "left")
    return every.agg(F.transform(F.sort_array(F.collect_list(F.struct("id", F.coalesce("n", F.lit(0)).alias("n")))), lambda x: x["n"]).alias("held"))


def _candidates(prints: DataFrame, least: float) -> DataFrame:
    """(reach, sig, fp, size, at, own): the places where different sets meet that may be alike.

    In any order of the signatures that is the same for all sets, two sets with the likeness share one of their first
    ones, as many as a set may lack and one more. Only these are dealt out, rare ones first, so that few sets meet.
    ``reach`` numbers the ranges of length; a set stands in its own range and, for larger sets, in the next one.
    ``at`` is the number of signatures of the set that come before this one.
    """
    rows = prints.join(F.broadcast(_commonness(prints))).withColumn("size", F.size("print"))
    first = (F.col("size") - F.ceil(F.col("size") * least - 1e-9) + 1).cast("int")
    ranked = F.sort_array(F.transform("print", lambda s: F.struct(F.get("held", F.pmod(s, F.lit(COUNTERS))).alias("n"), s.alias("sig"))))
    place = F.log(F.col("size").cast("double")) / max(-math.log(least), 0.01)
    own, last = F.floor(place), F.floor(place + 1 + 1e-9)
    rows = rows.select("fp", "size", F.posexplode(F.slice(ranked, 1, first)["sig"]).alias("at", "sig"))
    shared = rows.groupBy("sig").agg(F.min("fp").alias("low"), F.max("fp").alias("high")).where("low != high").select("sig")
    rows = rows.join(shared, "sig").distinct().withColumn("reach", F.explode(F.sequence(own, last)))
    return rows.select("reach", "sig", "fp", "size", "at", (F.col("reach") == own).alias("own"))


def _outposts(sets: DataFrame, least: float) -> DataFrame:
    """(fp): the sets of (fp, print, component) that suffice to find every link between different components.

    Signatures that only one set holds are never shared. Sets of one component that are equal without them have the same
    signatures to share, and the smallest of these sets is at least as like any other set as the rest are.
    """
    sigs = sets.select("fp", F.explode("print").alias("sig"))
    lone = sigs.groupBy("sig").agg(F.count("*").alias("n"), F.min("fp").alias("fp")).where("n = 1")
    lone = lone.groupBy("fp").agg(F.count("*").alias("lone"), F.bit_xor(F.xxhash64("sig")).alias("lone_mark"))
    mark = F.aggregate("print", F.lit(0).cast("long"), lambda m, s: m.bitwiseXOR(F.xxhash64(s)))
    rows = sets.select("fp", "component", F.size("print").alias("size"), mark.alias("mark")).join(lone, "fp", "left").fillna(0, ["lone", "lone_mark"])
    rows = rows.where(F.col("size") - F.col("lone") >= F.col("size") * least - 1e-9)
    rest = F.col("mark").bitwiseXOR(F.col("lone_mark")), F.col("size") - F.col("lone")
    return rows.groupBy("component", rest[0].alias("rest"), rest[1].alias("n")).agg(F.min_by("fp", F.struct("size", "fp")).alias("fp")).select("fp")


def near_copies(prints: DataFrame, id_col: str = "doc_id", print_col: str = "fingerprint", least: float = 0.8) -> DataFrame:
    """``prints`` with ``component``: the smallest id that links of fingerprints with a likeness of ``least`` lead to.

    Sets that meet are first compared with the one that has the fewest rarer signatures, mostly the text that others were
    made from. Then sets that are not yet connected are compared with each other: one of those that differ only in what no
    other set holds, and only where the places of the shared signature leave enough to share. A null id never names a
    group, unless it has no other; an empty table gives no rows. ``prints`` is read several times and should be a written table.
    """
    if not 0 < least <= 1:
        raise ValueError("least must be above 0 and at most 1")
    mark = F.xxhash64(print_col)
    marked = prints.select(mark.alias("fp"), F.col(print_col).alias("print"))
    meet, place = saved(_candidates(marked, least)), ["reach", "sig"]
    nodes = saved(marked.join(meet.select("fp").distinct(), "fp", "left_semi").dropDuplicates(["fp"]))
    fits = lambda a, b: F.least(a, b) >= F.greatest(a, b) * least - 1e-9

    def linked(pairs: DataFrame) -> DataFrame:
        pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        sides = pairs.join(nodes.toDF("a", "left"), "a").join(nodes.toDF("b", "right"), "b")
        return saved(sides.where(likeness(F.col("left"), F.col("right"), least) > 0).select("a", "b"))

    first = meet.where("own").groupBy(*place).agg(F.min(F.struct("at", "fp", "size")).alias("b")).select(*place, F.col("b.fp").alias("b"), F.col("b.size").alias("b_size"))
    links = linked(meet.join(first, place).where((F.col("fp") != F.col("b")) & fits(F.col("size"), F.col("b_size"))).select(F.col("fp").alias("a"), "b"))
    known = connected_components(links, "a", "b").withColumnRenamed("node", "fp")
    meet = meet.join(known, "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    apart = meet.groupBy(*place).agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high").select(*place)
    meet = saved(meet.join(apart, place).select(*place, "fp", "size", "at", "component", "own"))
    kept = _outposts(nodes.join(meet.select("fp", "component").distinct(), "fp"), least)
    meet = saved(meet.join(kept, "fp"))
    # two sets share no more than what follows their first shared signature, itself included
    other = meet.select(*place, *(F.col(c).alias(f"b_{c}") for c in ("fp", "size", "at", "component", "own")))
    needed = (F.col("size") + F.col("b_size")) * (least / (1 + least)) - 1e-9
    enough = (F.col("size") - F.col("at") >= needed) & (F.col("b_size") - F.col("b_at") >= needed)
    once = ~F.col("b_own") | (F.col("fp") < F.col("b_fp"))
    pairs = meet.where("own").join(other, place).where((F.col("component") != F.col("b_component")) & enough & once)
    links = links.unionAll(linked(pairs.select(F.col("fp").alias("a"), F.col("b_fp").alias("b"))))

    groups = connected_components(links, "a", "b").toDF("fp", "group")
    ids = prints.select(mark.alias("fp"), F.col(id_col).alias("id")).groupBy("fp").agg(F.min("id").alias("id"), F.count("*").alias("n"))
    ids = saved(ids.join(groups, "fp", "left").where("n > 1 or group is not null").withColumn("group", F.coalesce("group", "fp")))
    names = ids.join(ids.groupBy("group").agg(F.min("id").alias("_name")), "group").select(F.col("fp").alias("_fp"), "_name")
    found = prints.withColumn("_fp", mark).join(names, "_fp", "left")
    return found.select(*prints.columns, F.coalesce("_name", id_col).alias("component"))
