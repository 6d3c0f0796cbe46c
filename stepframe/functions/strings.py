"""String column functions, all native Spark expressions (no Python per row)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# every Unicode White_Space character (the property's 25 code points), as a regex class
WHITE_SPACE = r"[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
# characters that continue a word for title case: letters, combining marks, digits
WORD_CHARS = r"\p{L}\p{M}\p{N}"


def upper(c: Column) -> Column:
    return F.upper(c)


def lower(c: Column) -> Column:
    return F.lower(c)


def length(c: Column) -> Column:
    """Length in Unicode code points."""
    return F.char_length(c)


def title(c: Column) -> Column:
    """Lower-case, then upper-case the first character of every run of letters/marks/digits."""
    runs = F.regexp_extract_all(F.lower(c), F.lit(f"([{WORD_CHARS}]+|[^{WORD_CHARS}]+)"), 1)
    cap = F.transform(runs, lambda r: F.concat(F.upper(r.substr(F.lit(1), F.lit(1))), r.substr(F.lit(2), F.char_length(r))))
    return F.when(c.isNull(), F.lit(None)).otherwise(F.array_join(cap, ""))


def strip(c: Column) -> Column:
    """Remove Unicode white space from both ends."""
    return F.regexp_replace(F.regexp_replace(c, rf"^{WHITE_SPACE}+", ""), rf"{WHITE_SPACE}+$", "")


def lstrip(c: Column) -> Column:
    return F.regexp_replace(c, rf"^{WHITE_SPACE}+", "")


def rstrip(c: Column) -> Column:
    return F.regexp_replace(c, rf"{WHITE_SPACE}+$", "")


def slice_text(c: Column, start: int, length: int | None = None) -> Column:
    """Substring from 0-based ``start`` (negative counts from the end, clamped at 0), up to ``length`` code points."""
    n = F.char_length(c)
    if start >= 0:
        begin = F.lit(start + 1)
    else:
        begin = F.greatest(n + F.lit(start), F.lit(0)) + F.lit(1)
    ln = F.lit(length) if length is not None else n
    return F.when(c.isNull(), F.lit(None)).otherwise(c.substr(begin, ln))


def replace_all(c: Column, pattern: str, replacement: str | None) -> Column:
    """Regex replace-all; ``$1`` refers to groups; a null replacement means ''."""
    return F.regexp_replace(c, pattern, replacement or "")


def extract(c: Column, pattern: str, group: int = 0) -> Column:
    """Capture ``group`` of the first match (0 = whole match); no match gives null."""
    return F.when(c.rlike(pattern), F.regexp_extract(c, pattern, group))


def java_quote(text: str) -> str:
    """Java regex quoting of a literal, so it can be used as a split delimiter."""
    return r"\Q" + text.replace(r"\E", r"\E\\E\Q") + r"\E"


def split_literal(c: Column, delimiter: str = " ") -> Column:
    """Split on a literal delimiter, keeping empty pieces."""
    return F.split(c, java_quote(delimiter), -1)


def take(arr: Column, index: int, strict: bool = False) -> Column:
    """Element ``index`` (0-based, negative from the end); out of range is null unless ``strict``."""
    pos = F.lit(index + 1 if index >= 0 else index)
    return F.element_at(arr, pos) if strict else F.try_element_at(arr, pos)
