"""Step jobs over the uploaded main dataset (``dataset_rows``).

Each job reads the tables from a folder and returns the result DataFrame of one
configured step (or step list), as a user of the pipeline builder would set it
up.  The ``*_SQL`` constants state the same results in plain SQL over the same
tables; the test suite checks the jobs against them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import strings as S
from ..functions import timeseries as TS
from ..operators import aggregate, filters, joins, nulls, ordering, projection, reshape
from ..plans.pipeline import run_steps
from ..session import load

ORDER_INGEST = ["ingested_at", "row_id", "value", "stock"]


def _rows(spark: SparkSession, base: str) -> DataFrame:
    return load(spark, base, "dataset_rows")


# --- step list --------------------------------------------------------------------------------

STEP_LIST = [
    {"id": "s1", "type": "filter", "depends_on": [], "is_applied": True,
     "config": {"conditions": [{"column": "event_at", "operator": "<=", "value": "2024-09-02"}], "logic": "AND"}},
    {"id": "s2", "type": "expression", "depends_on": ["s1"], "is_applied": True,
     "config": {"expression": "price * (1 - 0.05)", "column_name": "disc_price"}},
    {"id": "s3", "type": "filter", "depends_on": ["s2"], "is_applied": False,
     "config": {"conditions": [{"column": "value", "operator": ">", "value": "1e9"}]}},
    {"id": "s4", "type": "groupby", "depends_on": ["s3"], "is_applied": True,
     "config": {"group_by": ["category", "grp"], "aggregations": [
         {"column": "disc_price", "function": "sum", "alias": "total"},
         {"column": "value", "function": "mean", "alias": "avg_value"},
         {"column": "row_id", "function": "count", "alias": "n"}]}},
    {"id": "s5", "type": "sort", "depends_on": ["s4"], "is_applied": True,
     "config": {"columns": ["category", "grp"], "descending": False}},
]


def run_step_list(spark: SparkSession, base: str) -> DataFrame:
    """Filter by calendar day, add a discounted price, skip a disabled filter, group and sort."""
    return run_steps(_rows(spark, base), STEP_LIST)


RUN_STEP_LIST_SQL = """
SELECT category, grp, coalesce(sum(price * (1 - 0.05)), 0) AS total, avg(value) AS avg_value, count(row_id) AS n
FROM dataset_rows WHERE CAST(event_at AS DATE) <= DATE '2024-09-02'
GROUP BY category, grp ORDER BY category NULLS FIRST, grp NULLS FIRST
"""


# --- aggregation ------------------------------------------------------------------------------

def group_aggregate(spark: SparkSession, base: str) -> DataFrame:
    """Per (city, grp): the value statistics with null and NaN rules, plus the row count."""
    aggs = [("value", fn, f"value_{fn}") for fn in ("sum", "mean", "min", "max", "median", "count", "std", "var")]
    aggs.append((None, "rows", "rows"))
    return aggregate.group_by(_rows(spark, base), ["city", "grp"], aggs)


GROUP_AGGREGATE_SQL = """
SELECT city, grp,
  coalesce(sum(value), 0) AS value_sum, avg(value) AS value_mean,
  coalesce(min(value) FILTER (WHERE NOT isnan(value)), min(value)) AS value_min,
  coalesce(max(value) FILTER (WHERE NOT isnan(value)), max(value)) AS value_max,
  quantile_cont(value, 0.5) AS value_median, count(value) AS value_count,
  stddev_samp(value) AS value_std, var_samp(value) AS value_var, count(*) AS rows
FROM dataset_rows GROUP BY city, grp
"""


def agg_first_last(spark: SparkSession, base: str) -> DataFrame:
    """Per account: the name of its first and last row by ingestion order, nulls included."""
    return aggregate.group_by(
        _rows(spark, base), ["account_id"], [("name", "first", "name_first"), ("name", "last", "name_last")], order_by=ORDER_INGEST
    )


AGG_FIRST_LAST_SQL = """
WITH r AS (
  SELECT account_id, name,
    row_number() OVER (PARTITION BY account_id ORDER BY ingested_at ASC NULLS FIRST, row_id ASC NULLS FIRST,
                       value ASC NULLS FIRST, stock ASC NULLS FIRST) AS rn_first,
    row_number() OVER (PARTITION BY account_id ORDER BY ingested_at DESC NULLS LAST, row_id DESC NULLS LAST,
                       value DESC NULLS LAST, stock DESC NULLS LAST) AS rn_last
  FROM dataset_rows)
SELECT account_id, max(name) FILTER (WHERE rn_first = 1) AS name_first, max(name) FILTER (WHERE rn_last = 1) AS name_last
FROM r GROUP BY account_id
"""


def agg_collect_lists(spark: SparkSession, base: str) -> DataFrame:
    """Per category: every city (repeats and nulls kept) and the distinct cities, sorted nulls first."""
    return aggregate.group_by(
        _rows(spark, base), ["category"], [("city", "collect_list", "city_list"), ("city", "collect_set", "city_set")]
    )


AGG_COLLECT_LISTS_SQL = """
WITH l AS (SELECT category, list(city ORDER BY city ASC NULLS FIRST) AS city_list FROM dataset_rows GROUP BY category),
     s AS (SELECT category, list(city ORDER BY city ASC NULLS FIRST) AS city_set
           FROM (SELECT DISTINCT category, city FROM dataset_rows) GROUP BY category)
SELECT l.category, l.city_list, s.city_set FROM l JOIN s ON l.category IS NOT DISTINCT FROM s.category
"""


def n_unique_with_null(spark: SparkSession, base: str) -> DataFrame:
    """Per grp: distinct cities and emails, a null counting as one more value."""
    return aggregate.group_by(_rows(spark, base), ["grp"], [("city", "n_unique", "city_unique"), ("email", "n_unique", "email_unique")])


N_UNIQUE_WITH_NULL_SQL = """
SELECT grp,
  count(DISTINCT city) + CAST(count(*) FILTER (WHERE city IS NULL) > 0 AS BIGINT) AS city_unique,
  count(DISTINCT email) + CAST(count(*) FILTER (WHERE email IS NULL) > 0 AS BIGINT) AS email_unique
FROM dataset_rows GROUP BY grp
"""


def approx_unique_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per category: approximate distinct emails and accounts (HyperLogLog++, 1 % relative standard error)."""
    df = _rows(spark, base)
    return df.groupBy("category").agg(
        F.approx_count_distinct("email", 0.01).alias("email_unique_approx"),
        F.approx_count_distinct("account_id", 0.01).alias("account_unique_approx"),
    )


# --- filters ----------------------------------------------------------------------------------

def filter_conditions(spark: SparkSession, base: str) -> DataFrame:
    """Rows meeting (value, category list, non-null name, price vs stock) OR (city prefix, note code, grp list)."""
    df = _rows(spark, base)
    group_a = [
        {"column": "value", "operator": ">", "value": 100},
        {"column": "category", "operator": "in", "value": ["A", "B"]},
        {"column": "name", "operator": "is_not_null"},
        {"column": "price", "operator": ">=", "compare_column": "stock"},
    ]
    group_b = [
        {"column": "city", "operator": "starts_with", "value": "Ka"},
        {"column": "notes", "operator": "contains", "value": "REF-"},
        {"column": "grp", "operator": "not_in", "value": ["x"]},
    ]
    kept = filters.filter_groups(df, [("AND", group_a), ("AND", group_b)], logic="OR")
    return kept.select("row_id", "account_id", "name", "city", "category", "grp", "value", "price", "stock", "notes")


FILTER_CONDITIONS_SQL = """
SELECT row_id, account_id, name, city, category, grp, value, price, stock, notes FROM dataset_rows
WHERE coalesce(value > 100 AND category IN ('A', 'B') AND name IS NOT NULL AND price >= stock, false)
   OR coalesce(starts_with(city, 'Ka') AND contains(notes, 'REF-') AND grp NOT IN ('x'), false)
"""


def filter_regex_text(spark: SparkSession, base: str) -> DataFrame:
    """Rows whose notes hold a five-digit reference code or whose email holds either marker text."""
    df = _rows(spark, base)
    kept = filters.filter_rows(
        df,
        [
            {"column": "notes", "operator": "regex", "value": "REF-[0-9]{5}"},
            {"column": "email", "operator": "contains", "value": ["@example.net", "EXAMPLE"]},
        ],
        logic="OR",
    )
    return kept.select("row_id", "notes", "email")


FILTER_REGEX_TEXT_SQL = """
SELECT row_id, notes, email FROM dataset_rows
WHERE regexp_matches(notes, 'REF-[0-9]{5}') OR contains(email, '@example.net') OR contains(email, 'EXAMPLE')
"""


def filter_typed_date(spark: SparkSession, base: str) -> DataFrame:
    """Rows by calendar day of event_at and closed_at, and by full timestamp of ingested_at."""
    df = _rows(spark, base)
    kept = filters.filter_rows(
        df,
        [
            {"column": "event_at", "operator": ">=", "value": "2024-03-15"},
            {"column": "closed_at", "operator": "=", "value": "2024-03-20"},
            {"column": "ingested_at", "operator": "<", "value": "2024-06-01 12:00:00"},
        ],
    )
    return kept.select("row_id", "event_at", "closed_at", "ingested_at")


FILTER_TYPED_DATE_SQL = """
SELECT row_id, event_at, closed_at, ingested_at FROM dataset_rows
WHERE CAST(event_at AS DATE) >= DATE '2024-03-15' AND CAST(closed_at AS DATE) = DATE '2024-03-20'
  AND ingested_at < TIMESTAMP '2024-06-01 12:00:00'
"""


def filter_typed_values(spark: SparkSession, base: str) -> DataFrame:
    """Conditions typed as text: a number, a yes/no flag, a US-layout date and a list of numbers."""
    df = _rows(spark, base)
    kept = filters.filter_rows(
        df,
        [
            {"column": "price", "operator": ">", "value": "1e2"},
            {"column": "is_active", "operator": "=", "value": "yes"},
            {"column": "event_at", "operator": ">=", "value": "03/15/2024"},
            {"column": "stock", "operator": "in", "value": ["10", "20", "30.0"]},
        ],
    )
    return kept.select("row_id", "price", "is_active", "event_at", "stock")


FILTER_TYPED_VALUES_SQL = """
SELECT row_id, price, is_active, event_at, stock FROM dataset_rows
WHERE price > 100.0 AND is_active = true AND CAST(event_at AS DATE) >= DATE '2024-03-15' AND stock IN (10, 20, 30)
"""


# --- projection -------------------------------------------------------------------------------

def select_cast(spark: SparkSession, base: str) -> DataFrame:
    """Chosen columns in order with lenient casts (values that do not convert become null)."""
    df = _rows(spark, base)
    out = projection.select_columns(
        df, ["row_id", "age", "value", "is_active", "date_text"],
        {"age": "string", "value": "bigint", "is_active": "string"}, strict=False,
    )
    return out.withColumn("date_text", iso_date_prefix(F.col("date_text")))


def iso_date_prefix(c):
    """Date of text that is 'yyyy-mm-dd' (after trimming spaces), optionally followed by a time part."""
    t = F.trim(c)
    return F.when(t.rlike(r"^\d{4}-\d{2}-\d{2}([T ].*)?$"), F.substring(t, 1, 10).try_cast("date"))


SELECT_CAST_SQL = r"""
SELECT row_id, CAST(age AS VARCHAR) AS age, TRY_CAST(trunc(value) AS BIGINT) AS value,
  CAST(is_active AS VARCHAR) AS is_active,
  CASE WHEN regexp_matches(trim(date_text), '^\d{4}-\d{2}-\d{2}([T ].*)?$')
       THEN TRY_CAST(substr(trim(date_text), 1, 10) AS DATE) END AS date_text
FROM dataset_rows
"""


def drop_rename(spark: SparkSession, base: str) -> DataFrame:
    """Drop four columns and rename three at once (name and city swap)."""
    df = projection.drop_columns(_rows(spark, base), ["notes", "tags", "weights", "date_text"])
    return projection.rename_columns(df, {"name": "city", "city": "name", "grp": "group_label"})


DROP_RENAME_SQL = """
SELECT row_id, account_id, name AS city, email, age, city AS name, category, grp AS group_label, value, price, stock,
  event_at, closed_at, is_active, ingested_at FROM dataset_rows
"""


def with_columns_batch(spark: SparkSession, base: str) -> DataFrame:
    """Doubled price, the input price, a literal and a copied column, all computed from the input."""
    df = _rows(spark, base)
    out = projection.with_columns(
        df, {"price": F.col("price") * 2, "old_price": F.col("price"), "source": F.lit("upload"), "stock_copy": F.col("stock")}
    )
    return out.select("row_id", "price", "old_price", "source", "stock_copy")


WITH_COLUMNS_BATCH_SQL = """
SELECT row_id, price * 2 AS price, price AS old_price, 'upload' AS source, stock AS stock_copy FROM dataset_rows
"""


def expression_column(spark: SparkSession, base: str) -> DataFrame:
    """A gross amount and a per-account rank from user SQL expressions (a scalar and a window)."""
    df = _rows(spark, base)
    df = projection.expression_column(df, "gross", "price * coalesce(stock, 0)")
    df = projection.expression_column(
        df, "rank_in_account", "row_number() over (partition by account_id order by ingested_at, row_id, value, stock)"
    )
    return df.select("row_id", "account_id", "ingested_at", "gross", F.col("rank_in_account").cast("int").alias("rank_in_account"))


EXPRESSION_COLUMN_SQL = """
SELECT row_id, account_id, ingested_at, price * coalesce(stock, 0) AS gross,
  CAST(row_number() OVER (PARTITION BY account_id ORDER BY ingested_at NULLS FIRST, row_id NULLS FIRST,
                          value NULLS FIRST, stock NULLS FIRST) AS INTEGER) AS rank_in_account
FROM dataset_rows
"""


# --- null handling ----------------------------------------------------------------------------

def drop_null_rows(spark: SparkSession, base: str) -> DataFrame:
    """Rows without nulls in name, value and event_at (NaN and empty text stay)."""
    return nulls.drop_nulls(_rows(spark, base), ["name", "value", "event_at"]).select("row_id", "name", "value", "event_at")


DROP_NULL_ROWS_SQL = """
SELECT row_id, name, value, event_at FROM dataset_rows
WHERE name IS NOT NULL AND value IS NOT NULL AND event_at IS NOT NULL
"""


def fill_literal(spark: SparkSession, base: str) -> DataFrame:
    """Typed literal fills: text, integer, float (NaN untouched) and an integer column filled as text."""
    df = _rows(spark, base)
    out = nulls.fill_literal(df, {"city": "unknown", "stock": 0, "value": -1.0, "age": "n/a"}, {"age": "string"})
    return out.select("row_id", "city", "stock", "value", "age")


FILL_LITERAL_SQL = """
SELECT row_id, coalesce(city, 'unknown') AS city, coalesce(stock, 0) AS stock, coalesce(value, -1.0) AS value,
  coalesce(CAST(age AS VARCHAR), 'n/a') AS age FROM dataset_rows
"""


def fill_mean_median(spark: SparkSession, base: str) -> DataFrame:
    """Nulls of age filled with the overall mean, nulls of stock with the overall median."""
    df = _rows(spark, base).select("row_id", "age", "stock")
    out = nulls.fill_statistic(df, {"age": "mean", "stock": "median"}, out={"age": "age_filled", "stock": "stock_filled"})
    return out.select("row_id", "age_filled", "stock_filled")


FILL_MEAN_MEDIAN_SQL = """
SELECT row_id, coalesce(CAST(age AS DOUBLE), (SELECT avg(age) FROM dataset_rows)) AS age_filled,
  coalesce(CAST(stock AS DOUBLE), (SELECT quantile_cont(stock, 0.5) FROM dataset_rows)) AS stock_filled
FROM dataset_rows
"""


def fill_forward_global(spark: SparkSession, base: str) -> DataFrame:
    """City carried forward over the whole table in ingestion order (no single-task window)."""
    df = _rows(spark, base).select("row_id", "ingested_at", "value", "stock", "city")
    out = nulls.fill_forward(df, "city", ORDER_INGEST, out="city_ffill")
    return out.select("row_id", "ingested_at", "value", "stock", "city_ffill")


FILL_FORWARD_GLOBAL_SQL = """
SELECT row_id, ingested_at, value, stock,
  last_value(city IGNORE NULLS) OVER (ORDER BY ingested_at ASC NULLS FIRST, row_id ASC NULLS FIRST, value ASC NULLS FIRST,
     stock ASC NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS city_ffill
FROM dataset_rows
"""


def fill_backward_by_key(spark: SparkSession, base: str) -> DataFrame:
    """Age filled from the next later row of the same account (hot accounts are split across tasks)."""
    df = _rows(spark, base).select("account_id", "row_id", "event_at", "ingested_at", "age")
    out = nulls.fill_backward(df, "age", ["event_at", "row_id", "ingested_at"], partition_by=["account_id"], out="age_bfill")
    return out.select("account_id", "row_id", "event_at", "ingested_at", "age_bfill")


FILL_BACKWARD_BY_KEY_SQL = """
SELECT account_id, row_id, event_at, ingested_at,
  first_value(age IGNORE NULLS) OVER (PARTITION BY account_id ORDER BY event_at ASC NULLS FIRST, row_id ASC NULLS FIRST,
     ingested_at ASC NULLS FIRST ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS age_bfill
FROM dataset_rows
"""


# --- strings ----------------------------------------------------------------------------------

def str_case_length(spark: SparkSession, base: str) -> DataFrame:
    """Upper case, lower case and length in code points of name."""
    df = _rows(spark, base)
    n = F.col("name")
    return df.select("row_id", S.upper(n).alias("name_upper"), S.lower(n).alias("name_lower"), S.length(n).alias("name_len"))


STR_CASE_LENGTH_SQL = """
SELECT row_id, upper(name) AS name_upper, lower(name) AS name_lower, CAST(length(name) AS INTEGER) AS name_len FROM dataset_rows
"""


def str_title_case(spark: SparkSession, base: str) -> DataFrame:
    """name in title case, a new word after any character that is not a letter, mark or digit."""
    df = _rows(spark, base)
    return df.select("row_id", S.title(F.col("name")).alias("name_title"))


def str_strip_whitespace(spark: SparkSession, base: str) -> DataFrame:
    """Unicode white space removed from both ends, the start or the end of text columns."""
    df = _rows(spark, base)
    return df.select(
        "row_id", S.strip(F.col("name")).alias("name_strip"), S.lstrip(F.col("city")).alias("city_lstrip"),
        S.rstrip(F.col("email")).alias("email_rstrip"),
    )


STR_STRIP_WHITESPACE_SQL = f"""
SELECT row_id,
  regexp_replace(regexp_replace(name, '^{S.WHITE_SPACE}+', ''), '{S.WHITE_SPACE}+$', '') AS name_strip,
  regexp_replace(city, '^{S.WHITE_SPACE}+', '') AS city_lstrip,
  regexp_replace(email, '{S.WHITE_SPACE}+$', '') AS email_rstrip
FROM dataset_rows
"""


def str_extract_ref(spark: SparkSession, base: str) -> DataFrame:
    """The five digits of the first reference code in notes, or null."""
    df = _rows(spark, base)
    return df.select("row_id", S.extract(F.col("notes"), r"(?i)ref[- ](\d{5})", 1).alias("ref_code"))


STR_EXTRACT_REF_SQL = r"""
SELECT row_id, CASE WHEN regexp_matches(notes, '(?i)ref[- ](\d{5})') THEN regexp_extract(notes, '(?i)ref[- ](\d{5})', 1) END AS ref_code
FROM dataset_rows
"""


def str_split_take(spark: SparkSession, base: str) -> DataFrame:
    """email split on a literal ', ' with its first, last and third piece."""
    df = _rows(spark, base)
    parts = S.split_literal(F.col("email"), ", ")
    return df.select(
        "row_id", parts.alias("parts"), S.take(parts, 0).alias("first_part"), S.take(parts, -1).alias("last_part"),
        S.take(parts, 2).alias("third_part"),
    )


STR_SPLIT_TAKE_SQL = """
SELECT row_id, string_split(email, ', ') AS parts, string_split(email, ', ')[1] AS first_part,
  string_split(email, ', ')[-1] AS last_part, string_split(email, ', ')[3] AS third_part
FROM dataset_rows
"""


def str_slice_replace(spark: SparkSession, base: str) -> DataFrame:
    """Head and tail slices of name, and notes with reference codes partly masked."""
    df = _rows(spark, base)
    return df.select(
        "row_id",
        S.slice_text(F.col("name"), 0, 5).alias("name_head"),
        S.slice_text(F.col("name"), -3, 3).alias("name_tail"),
        S.replace_all(F.col("notes"), r"REF-(\d{3})(\d{2})", "REF-$1**").alias("notes_masked"),
    )


STR_SLICE_REPLACE_SQL = r"""
SELECT row_id, substr(name, 1, 5) AS name_head,
  CASE WHEN length(name) >= 3 THEN substr(name, length(name) - 2, 3) ELSE name END AS name_tail,
  regexp_replace(notes, 'REF-(\d{3})(\d{2})', 'REF-\1**', 'g') AS notes_masked
FROM dataset_rows
"""


# --- time -------------------------------------------------------------------------------------

def ts_extract_parts(spark: SparkSession, base: str) -> DataFrame:
    """Calendar parts of event_at: year to second, quarter, ISO week, weekday Monday 1."""
    df = _rows(spark, base)
    c = F.col("event_at")
    parts = {"year": "year", "month": "month", "day": "day", "hour": "hour", "minute": "minute", "second": "second",
             "quarter": "quarter", "iso_week": "week", "weekday": "dayofweek"}
    return df.select("row_id", *[TS.extract(c, p).cast("int").alias(k) for k, p in parts.items()])


TS_EXTRACT_PARTS_SQL = """
SELECT row_id, CAST(year(event_at) AS INTEGER) AS year, CAST(month(event_at) AS INTEGER) AS month,
  CAST(day(event_at) AS INTEGER) AS day, CAST(hour(event_at) AS INTEGER) AS hour, CAST(minute(event_at) AS INTEGER) AS minute,
  CAST(second(event_at) AS INTEGER) AS second, CAST(quarter(event_at) AS INTEGER) AS quarter,
  CAST(week(event_at) AS INTEGER) AS iso_week, CAST(isodow(event_at) AS INTEGER) AS weekday
FROM dataset_rows
"""


def ts_add_offset(spark: SparkSession, base: str) -> DataFrame:
    """event_at shifted by minutes, weeks and calendar months (clamped to month end)."""
    df = _rows(spark, base)
    c = F.col("event_at")
    return df.select(
        "row_id",
        TS.shift(c, 90, "minutes").alias("plus_90_min"),
        TS.shift(c, 2, "weeks", "subtract").alias("minus_2_weeks"),
        TS.shift(c, 1, "months").alias("plus_1_month"),
        TS.shift(c, 1, "months", "subtract").alias("minus_1_month"),
    )


TS_ADD_OFFSET_SQL = """
SELECT row_id, event_at + INTERVAL 90 MINUTE AS plus_90_min, event_at - INTERVAL 14 DAY AS minus_2_weeks,
  event_at + INTERVAL 1 MONTH AS plus_1_month, event_at - INTERVAL 1 MONTH AS minus_1_month
FROM dataset_rows
"""


def ts_diff_epoch(spark: SparkSession, base: str) -> DataFrame:
    """Open duration in microseconds and epoch numbers of event_at."""
    df = _rows(spark, base)
    c = F.col("event_at")
    return df.select(
        "row_id",
        TS.micros_between(c, F.col("closed_at")).alias("open_us"),
        TS.epoch(c, "us").alias("event_epoch_us"),
        TS.epoch(c, "ms").alias("event_epoch_ms"),
        TS.epoch(c, "ns").alias("event_epoch_ns"),
    )


TS_DIFF_EPOCH_SQL = """
SELECT row_id, epoch_us(closed_at) - epoch_us(event_at) AS open_us, epoch_us(event_at) AS event_epoch_us,
  CAST(floor(epoch_us(event_at) / 1000) AS BIGINT) AS event_epoch_ms, epoch_us(event_at) * 1000 AS event_epoch_ns
FROM dataset_rows
"""


def ts_truncate_round(spark: SparkSession, base: str) -> DataFrame:
    """event_at truncated to hour, week and month, and rounded to day and month."""
    df = _rows(spark, base)
    c = F.col("event_at")
    return df.select(
        "row_id",
        TS.truncate(c, "hour").alias("hour_trunc"),
        TS.truncate(c, "week").alias("week_trunc"),
        TS.truncate(c, "month").alias("month_trunc"),
        TS.round_to(c, "day").alias("day_round"),
        TS.round_to(c, "month").alias("month_round"),
    )


TS_TRUNCATE_ROUND_SQL = """
SELECT row_id, CAST(date_trunc('hour', event_at) AS TIMESTAMP) AS hour_trunc,
  CAST(date_trunc('week', event_at) AS TIMESTAMP) AS week_trunc, CAST(date_trunc('month', event_at) AS TIMESTAMP) AS month_trunc,
  CASE WHEN epoch_us(event_at) - epoch_us(date_trunc('day', event_at))
            >= epoch_us(date_trunc('day', event_at) + INTERVAL 1 DAY) - epoch_us(event_at)
       THEN CAST(date_trunc('day', event_at) + INTERVAL 1 DAY AS TIMESTAMP) ELSE CAST(date_trunc('day', event_at) AS TIMESTAMP) END AS day_round,
  CASE WHEN epoch_us(event_at) - epoch_us(date_trunc('month', event_at))
            >= epoch_us(date_trunc('month', event_at) + INTERVAL 1 MONTH) - epoch_us(event_at)
       THEN CAST(date_trunc('month', event_at) + INTERVAL 1 MONTH AS TIMESTAMP) ELSE CAST(date_trunc('month', event_at) AS TIMESTAMP) END AS month_round
FROM dataset_rows
"""


def tz_normalize(spark: SparkSession, base: str) -> DataFrame:
    """event_at read as Europe/Berlin wall time, expressed as UTC and as New York wall time."""
    df = _rows(spark, base)
    c = F.col("event_at")
    return df.select(
        "row_id", TS.normalize_zone(c, "Europe/Berlin", "UTC").alias("event_utc"),
        TS.normalize_zone(c, "Europe/Berlin", "America/New_York").alias("event_ny"),
    )


# --- reshape ----------------------------------------------------------------------------------

def pivot_auto(spark: SparkSession, base: str) -> DataFrame:
    """Sum of price per grp and category, categories discovered (at most 200)."""
    return reshape.pivot(_rows(spark, base), ["grp"], "category", "price", "sum")


PIVOT_AUTO_SQL = "SELECT grp, " + ", ".join(
    f"sum(price) FILTER (WHERE category = '{c}') AS \"{c}\"" for c in "ABCDEFGHIJKL"
) + ", sum(price) FILTER (WHERE category IS NULL) AS \"null\" FROM dataset_rows GROUP BY grp"


def pivot_first_ordered(spark: SparkSession, base: str) -> DataFrame:
    """Per account, the city of the first row of each grp by ingestion order."""
    return reshape.pivot(_rows(spark, base), ["account_id"], "grp", "city", "first", on_values=["x", "y", "z", None], order_by=ORDER_INGEST)


PIVOT_FIRST_ORDERED_SQL = """
WITH r AS (SELECT account_id, grp, city, row_number() OVER (PARTITION BY account_id, grp ORDER BY ingested_at ASC NULLS FIRST,
             row_id ASC NULLS FIRST, value ASC NULLS FIRST, stock ASC NULLS FIRST) AS rn FROM dataset_rows)
SELECT account_id, max(city) FILTER (WHERE grp = 'x' AND rn = 1) AS x, max(city) FILTER (WHERE grp = 'y' AND rn = 1) AS y,
  max(city) FILTER (WHERE grp = 'z' AND rn = 1) AS z, max(city) FILTER (WHERE grp IS NULL AND rn = 1) AS "null"
FROM r GROUP BY account_id
"""


def unpivot_values(spark: SparkSession, base: str) -> DataFrame:
    """price, value and stock melted into (row_id, variable, amount) rows."""
    df = _rows(spark, base)
    return reshape.unpivot(df, ["row_id"], ["price", "value", "stock"], "variable", "amount", cast_to="double")


UNPIVOT_VALUES_SQL = """
SELECT row_id, 'price' AS variable, price AS amount FROM dataset_rows
UNION ALL SELECT row_id, 'value', value FROM dataset_rows
UNION ALL SELECT row_id, 'stock', CAST(stock AS DOUBLE) FROM dataset_rows
"""


def explode_lockstep(spark: SparkSession, base: str) -> DataFrame:
    """tags and weights exploded together; rows whose lists differ in length are set aside."""
    df = _rows(spark, base).select("row_id", "tags", "weights")
    out, _quarantine = reshape.explode_lockstep(df, ["tags", "weights"], keep=["row_id"], names=["tag", "weight"], strict=False)
    return out.select("row_id", "pos", "tag", "weight")


def explode_lockstep_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """The rows ``explode_lockstep`` sets aside, with the reason."""
    df = _rows(spark, base).select("row_id", "tags", "weights")
    _out, quarantine = reshape.explode_lockstep(df, ["tags", "weights"], keep=["row_id"], names=["tag", "weight"], strict=False)
    return quarantine


EXPLODE_LOCKSTEP_SQL = """
WITH d AS (SELECT row_id, tags, weights, coalesce(len(tags), 0) AS lt, coalesce(len(weights), 0) AS lw FROM dataset_rows)
SELECT row_id, CAST(NULL AS INTEGER) AS pos, CAST(NULL AS VARCHAR) AS tag, CAST(NULL AS DOUBLE) AS weight FROM d WHERE lt = 0 AND lw = 0
UNION ALL
SELECT row_id, CAST(pos AS INTEGER), tags[pos + 1], weights[pos + 1]
FROM (SELECT row_id, tags, weights, unnest(range(0, lt)) AS pos FROM d WHERE lt = lw AND lt > 0)
"""


def union_by_name(spark: SparkSession, base: str) -> DataFrame:
    """The dataset's (row_id, name, value) stacked with snapshot rows, extra filled with null on the left."""
    left = _rows(spark, base).select("row_id", "name", "value")
    right = load(spark, base, "snapshot_rows").select("row_id", "name", "extra", F.col("value").cast("double").alias("value"))
    return reshape.union_by_name(left, right, allow_missing=True).select("row_id", "name", "value", "extra")


UNION_BY_NAME_SQL = """
SELECT row_id, name, value, CAST(NULL AS VARCHAR) AS extra FROM dataset_rows
UNION ALL SELECT row_id, name, CAST(value AS DOUBLE), extra FROM snapshot_rows
"""


# --- ordering and dedup -----------------------------------------------------------------------

def sort_nulls_first(spark: SparkSession, base: str) -> DataFrame:
    """Position of every row by city, value desc, row_id, ingested_at, stock (nulls first), computed distributed."""
    df = _rows(spark, base).select("row_id", "city", "value", "ingested_at", "stock")
    order = ["city", ("value", "desc"), "row_id", "ingested_at", "stock"]
    out = ordering.with_position(df, order, out="sort_pos", base=1)
    return out.select("sort_pos", "row_id", "city", "value", "ingested_at", "stock")


SORT_NULLS_FIRST_SQL = """
SELECT row_number() OVER (ORDER BY city ASC NULLS FIRST, value DESC NULLS FIRST, row_id ASC NULLS FIRST,
  ingested_at ASC NULLS FIRST, stock ASC NULLS FIRST) AS sort_pos, row_id, city, value, ingested_at, stock
FROM dataset_rows
"""


def topk_smallest(spark: SparkSession, base: str) -> DataFrame:
    """The 10 cheapest rows (ties by row_id, then ingestion time) with their rank."""
    df = _rows(spark, base).select("row_id", "price", "ingested_at")
    out = ordering.top_k(df, "price", 10, tie_breakers=["row_id", "ingested_at"], rank="rank")
    return out.select("rank", "row_id", "price", "ingested_at")


TOPK_SMALLEST_SQL = """
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY price ASC NULLS FIRST, row_id ASC NULLS FIRST,
  ingested_at ASC NULLS FIRST) AS INTEGER) AS rank, row_id, price, ingested_at FROM dataset_rows) WHERE rank <= 10
"""


def preview_page(spark: SparkSession, base: str) -> DataFrame:
    """Rows 1000..1099 in (row_id, ingested_at, value, stock) order with the total row count."""
    df = _rows(spark, base).select("row_id", "ingested_at", "value", "stock")
    page = ordering.preview_page(df, ["row_id", "ingested_at", "value", "stock"], offset=1000, limit=100)
    return page.select("position", "row_id", "ingested_at", "value", "stock", "total_rows")


PREVIEW_PAGE_SQL = """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY row_id ASC NULLS FIRST, ingested_at ASC NULLS FIRST, value ASC NULLS FIRST,
    stock ASC NULLS FIRST) - 1 AS position, row_id, ingested_at, value, stock, count(*) OVER () AS total_rows
  FROM dataset_rows) WHERE position >= 1000 AND position < 1100
"""


def row_count(spark: SparkSession, base: str) -> DataFrame:
    """Number of rows of the main dataset, repeats included (the cached row count)."""
    return ordering.row_count(_rows(spark, base))


ROW_COUNT_SQL = "SELECT count(*) AS row_count FROM dataset_rows"


def sample_fraction(spark: SparkSession, base: str) -> DataFrame:
    """About a quarter of the rows, chosen by a content hash with seed 7."""
    out = ordering.sample_fraction(_rows(spark, base), 0.25, seed=7)
    return out.select("row_id", "account_id", "value", "ingested_at")


def dedup_any(spark: SparkSession, base: str) -> DataFrame:
    """One row per (row_id, account_id); the representative row is arbitrary."""
    df = _rows(spark, base).select("row_id", "account_id", "value", "ingested_at")
    return ordering.dedup_any(df, ["row_id", "account_id"])


def dedup_drop_repeated(spark: SparkSession, base: str) -> DataFrame:
    """Only the rows whose row_id occurs exactly once (exact repeats count twice)."""
    df = _rows(spark, base).select("row_id", "account_id", "value", "ingested_at")
    return ordering.dedup_drop_repeated(df, ["row_id"])


DEDUP_DROP_REPEATED_SQL = """
SELECT row_id, account_id, value, ingested_at FROM dataset_rows
WHERE row_id IN (SELECT row_id FROM dataset_rows GROUP BY row_id HAVING count(*) = 1)
"""


def dedup_keep_first(spark: SparkSession, base: str) -> DataFrame:
    """The first reported row of every (account, email) pair."""
    df = _rows(spark, base).select("account_id", "email", "row_id", "ingested_at", "value", "stock")
    out = ordering.dedup_keep(df, ["account_id", "email"], ORDER_INGEST, keep="first")
    return out.select("account_id", "email", "row_id", "ingested_at")


DEDUP_KEEP_FIRST_SQL = """
SELECT account_id, email, row_id, ingested_at FROM (
  SELECT *, row_number() OVER (PARTITION BY account_id, email ORDER BY ingested_at ASC NULLS FIRST, row_id ASC NULLS FIRST,
    value ASC NULLS FIRST, stock ASC NULLS FIRST) AS rn FROM dataset_rows) WHERE rn = 1
"""


def dedup_keep_latest(spark: SparkSession, base: str) -> DataFrame:
    """The latest re-sent version of every row_id."""
    df = _rows(spark, base).select("row_id", "account_id", "value", "stock", "ingested_at")
    return ordering.dedup_keep(df, ["row_id"], ["ingested_at", "value", "stock"], keep="last")


DEDUP_KEEP_LATEST_SQL = """
SELECT row_id, account_id, value, stock, ingested_at FROM (
  SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY ingested_at DESC NULLS LAST, value DESC NULLS LAST,
    stock DESC NULLS LAST) AS rn FROM dataset_rows) WHERE rn = 1
"""


def join_cross_categories(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct category paired with every distinct grp (a complete chart grid)."""
    df = _rows(spark, base)
    cats = df.select("category").distinct()
    grps = df.select("grp").distinct()
    return joins.join(cats, grps, how="cross")


JOIN_CROSS_CATEGORIES_SQL = """
SELECT c.category, g.grp FROM (SELECT DISTINCT category FROM dataset_rows) c CROSS JOIN (SELECT DISTINCT grp FROM dataset_rows) g
"""


CHART_STEP_LIST = [
    {"id": "active", "type": "filter", "config": {"conditions": [{"column": "is_active", "operator": "=", "value": True}]}},
    {"id": "bars", "type": "plot_bar", "depends_on": ["active"], "config": {"x_column": "category", "y_column": "price", "aggregation": "sum"}},
    {"id": "totals", "type": "groupby", "depends_on": ["bars"],
     "config": {"group_by": ["grp"], "aggregations": [{"column": "price", "function": "sum", "alias": "y"}]}},
]


def preview_chart_step(spark: SparkSession, base: str) -> DataFrame:
    """A step list previewed at a chart in its middle, which shows the chart's table, and at the step after it."""
    rows = load(spark, base, "dataset_rows")
    bars, totals = (run_steps(rows, CHART_STEP_LIST, target=step) for step in ("bars", "totals"))
    return bars.select(F.lit("bars").alias("step_id"), "x", "y").unionAll(totals.select(F.lit("totals"), "grp", "y"))


PREVIEW_CHART_STEP_SQL = """
SELECT 'bars' AS step_id, category AS x, sum(price) AS y FROM dataset_rows WHERE is_active GROUP BY category
UNION ALL SELECT 'totals', grp, sum(price) FROM dataset_rows WHERE is_active GROUP BY grp
"""
