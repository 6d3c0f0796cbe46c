"""Datasource readers for files and databases, and output writers.

Parquet, CSV, JSON (one array per file) and line-delimited JSON files go
through Spark's readers.  CSV ``skip_rows`` has no reader option, so files
with skipped lines are read as text and handed to the landing-line parser.
Databases are read through JDBC, in parallel over a numeric column range.
"""

from __future__ import annotations

import csv
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .landing import CsvOptions
from .sqlview import check_query


def normalize_headers(names: Sequence[str]) -> list[str]:
    """Trimmed column names; blanks become ``column_<i+1>``; repeats get ``_1``, ``_2``, ..."""
    seen: dict[str, int] = {}
    out = []
    for i, raw in enumerate(names):
        base = (raw or "").strip() or f"column_{i + 1}"
        n = seen.get(base, 0)
        out.append(base if n == 0 else f"{base}_{n}")
        seen[base] = n + 1
    return out


def charset(name: str) -> str:
    """Charset name as Spark's readers expect it (``utf8`` -> ``UTF-8``, ``latin1`` -> ``ISO-8859-1``)."""
    aliases = {"utf8": "UTF-8", "utf-8": "UTF-8", "latin1": "ISO-8859-1", "latin-1": "ISO-8859-1", "ascii": "US-ASCII"}
    return aliases.get((name or "utf8").strip().lower(), name)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet file or a directory of Parquet files."""
    return spark.read.parquet(path)


def read_csv(spark: SparkSession, path: str, options: CsvOptions | None = None, schema: str | None = None) -> DataFrame:
    """CSV with the datasource options; header names normalised; dates inferred unless a schema is given."""
    o = options or CsvOptions()
    if o.skip_rows:
        raise ValueError("skip_rows needs the line parser: load the file's lines and use landing.read_csv_lines")
    reader = (
        spark.read.option("sep", o.delimiter).option("quote", o.quote_char).option("escape", o.quote_char)
        .option("header", o.has_header).option("encoding", charset(o.encoding)).option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
    )
    reader = reader.schema(schema) if schema else reader.option("inferSchema", True)
    df = reader.csv(path)
    if not o.has_header:
        return df
    # Spark renames blank and repeated header names itself; name the columns from the raw header line instead
    first = spark.read.option("encoding", charset(o.encoding)).text(path).limit(1).first()
    raw = next(csv.reader([first[0]], delimiter=o.delimiter, quotechar=o.quote_char)) if first else []
    return df.toDF(*normalize_headers(raw)) if len(raw) == len(df.columns) else df


def read_ndjson(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    r = spark.read
    if schema:
        r = r.schema(schema)
    return r.json(path)


def read_json_array(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Files holding one JSON array each (each file is parsed by one task)."""
    r = spark.read.option("multiLine", True)
    if schema:
        r = r.schema(schema)
    return r.json(path)


def read_jdbc(
    spark: SparkSession,
    url: str,
    query: str,
    partition_column: str | None = None,
    lower: int | None = None,
    upper: int | None = None,
    partitions: int = 8,
    properties: dict | None = None,
) -> DataFrame:
    """A read-only query through JDBC; with ``partition_column`` the range is split over ``partitions`` tasks."""
    check_query(query)
    r = spark.read.format("jdbc").option("url", url)
    for k, v in (properties or {}).items():
        r = r.option(k, v)
    if partition_column is None:
        return r.option("query", query).load()
    if lower is None or upper is None:
        bounds = r.option("query", f"SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM ({query}) q").load().first()
        lower, upper = bounds[0], bounds[1]
    return (
        r.option("dbtable", f"({query}) q")
        .option("partitionColumn", partition_column)
        .option("lowerBound", int(lower))
        .option("upperBound", int(upper))
        .option("numPartitions", int(partitions))
        .load()
    )


def write_outputs(df: DataFrame, folder: str, formats: Sequence[str] = ("csv", "parquet", "ndjson")) -> dict[str, str]:
    """Write ``df`` once per format under ``folder/<format>``; returns the paths.

    CSV writes null as an empty unquoted field and quotes fields holding the
    delimiter, the quote or a line break; timestamps keep microseconds.
    """
    paths = {}
    for fmt in formats:
        path = f"{folder}/{fmt}"
        w = df.write.mode("overwrite")
        if fmt == "csv":
            w.option("header", True).option("nullValue", "").option("emptyValue", '""').option("quote", '"').option("escape", '"').option(
                "ignoreLeadingWhiteSpace", False
            ).option("ignoreTrailingWhiteSpace", False).option(
                "timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
            ).csv(path)
        elif fmt == "parquet":
            w.parquet(path)
        elif fmt in ("ndjson", "json"):
            w.option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").option("ignoreNullFields", False).json(path)
        else:
            raise ValueError(f"unknown output format {fmt!r}")
        paths[fmt] = path
    return paths


# The CSV reader maps an unquoted empty field to its null marker and a quoted empty
# field ("") to the empty string; with a marker that never occurs in text, the two stay apart.
UNQUOTED_EMPTY = "\u0000"


def read_back(spark: SparkSession, paths: dict[str, str], schema) -> dict[str, DataFrame]:
    """Read written outputs with the written schema (CSV as multi-line records, as quoted fields may hold line breaks)."""
    out = {}
    for fmt, path in paths.items():
        if fmt == "csv":
            out[fmt] = spark.read.schema(schema).option("header", True).option("multiLine", True).option("quote", '"').option("escape", '"').option(
                "timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
            ).option("nullValue", UNQUOTED_EMPTY).option("emptyValue", "").csv(path)
        elif fmt == "parquet":
            out[fmt] = spark.read.parquet(path)
        else:
            out[fmt] = spark.read.schema(schema).option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").json(path)
    return out


def count_differences(a: DataFrame, b: DataFrame) -> int:
    """Rows in one multiset and not the other (0 when equal as multisets)."""
    return a.exceptAll(b).count() + b.exceptAll(a).count()
