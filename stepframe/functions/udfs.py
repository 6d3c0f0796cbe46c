"""Declared row functions: catalog code checked, compiled once, run over Arrow batches.

A catalog entry holds Python source defining one function, its input types and
its output type.  Before use the source is parsed and refused when it imports a
module other than ``re``, touches files, processes or interpreter internals, or uses
an attribute that plain values and patterns do not have.
The function then runs on executors over Arrow batches; values arrive as exact
Python values, nulls as ``None``.
Also here: the three built-in helpers as native expressions.
"""

from __future__ import annotations

import ast
import datetime as dt
import decimal
import json
import re
from collections.abc import Callable
from types import SimpleNamespace

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

ALLOWED_MODULES = {"re"}
# names whose use reaches files, processes or the interpreter
FORBIDDEN_NAMES = {
    "open", "exec", "eval", "compile", "__import__", "globals", "locals", "vars", "getattr", "setattr",
    "delattr", "input", "breakpoint", "exit", "quit", "os", "sys", "subprocess", "shutil", "socket",
    "pathlib", "io", "builtins", "importlib",
}
# the functions and flags of ``re`` that declared code gets; the module itself would lead to others
PATTERNS = SimpleNamespace(**{
    name: getattr(re, name)
    for name in (
        "compile", "search", "match", "fullmatch", "split", "findall", "finditer", "sub", "subn", "escape",
        "A", "ASCII", "I", "IGNORECASE", "M", "MULTILINE", "S", "DOTALL", "X", "VERBOSE",
    )
})
VALUE_TYPES = (str, int, float, bool, bytes, list, dict, set, tuple, dt.date, dt.datetime, dt.timedelta, decimal.Decimal, re.Pattern, re.Match)
# ``format`` can read any attribute named in its text
ALLOWED_ATTRIBUTES = {a for t in (*VALUE_TYPES, PATTERNS) for a in dir(t) if not a.startswith("_")} - {"format", "format_map"}
SAFE_BUILTINS = {
    name: __builtins__[name] if isinstance(__builtins__, dict) else getattr(__builtins__, name)
    for name in (
        "abs", "all", "any", "bool", "dict", "enumerate", "filter", "float", "int", "isinstance", "len", "list",
        "map", "max", "min", "range", "reversed", "round", "set", "sorted", "str", "sum", "tuple", "zip", "None",
        "True", "False", "ValueError", "TypeError", "KeyError", "IndexError", "Exception",
    )
    if (name in __builtins__ if isinstance(__builtins__, dict) else hasattr(__builtins__, name))
}

# catalog type names and their Spark SQL types
DTYPES = {
    "Int64": "bigint", "Int32": "int", "Float64": "double", "Float32": "float", "String": "string",
    "Utf8": "string", "Boolean": "boolean", "Date": "date", "Datetime": "timestamp_ntz", "List(String)": "array<string>",
}


class ForbiddenCode(ValueError):
    """Raised for catalog code that may not run."""


def check_code(code: str) -> ast.Module:
    """Parse ``code`` and refuse forbidden imports, names and attributes."""
    try:
        tree = ast.parse(code)
    except SyntaxError as exc:
        raise ForbiddenCode(f"code does not parse: {exc}") from exc
    for node in ast.walk(tree):
        if isinstance(node, ast.Import):
            for alias in node.names:
                if alias.name.split(".")[0] not in ALLOWED_MODULES:
                    raise ForbiddenCode(f"import of {alias.name!r} is not allowed")
        elif isinstance(node, ast.ImportFrom):
            if (node.module or "").split(".")[0] not in ALLOWED_MODULES:
                raise ForbiddenCode(f"import from {node.module!r} is not allowed")
        elif isinstance(node, ast.Name) and node.id in FORBIDDEN_NAMES:
            raise ForbiddenCode(f"use of {node.id!r} is not allowed")
        elif isinstance(node, ast.Attribute) and node.attr not in ALLOWED_ATTRIBUTES:
            raise ForbiddenCode(f"access to {node.attr!r} is not allowed")
        elif isinstance(node, ast.MatchClass) and node.kwd_attrs:
            raise ForbiddenCode("class patterns that read attributes are not allowed")
    if not any(isinstance(n, ast.FunctionDef) for n in tree.body):
        raise ForbiddenCode("code must define a function")
    return tree


def _guarded_import(name, globals=None, locals=None, fromlist=(), level=0):
    if name.split(".")[0] not in ALLOWED_MODULES:
        raise ForbiddenCode(f"import of {name!r} is not allowed")
    return PATTERNS


def compile_function(code: str) -> Callable:
    """The last function defined by checked ``code``, bound to a namespace with safe builtins only."""
    tree = check_code(code)
    namespace: dict = {"__builtins__": {**SAFE_BUILTINS, "__import__": _guarded_import}, "re": PATTERNS}
    exec(compile(tree, "<catalog function>", "exec"), namespace)  # checked above
    fn_name = [n.name for n in tree.body if isinstance(n, ast.FunctionDef)][-1]
    return namespace[fn_name]


def spark_dtype(name: str) -> str:
    return DTYPES.get(name, name)


def declared_udf(code: str, output_dtype: str, n_inputs: int | None = None) -> Callable[..., Column]:
    """A column function running catalog ``code`` row by row inside Arrow batches."""
    fn = compile_function(code)
    out_type = spark_dtype(output_dtype)
    arrow_type = to_arrow_type(DataType.fromDDL(out_type))

    @F.arrow_udf(out_type)
    def run(*cols: pa.Array) -> pa.Array:
        return pa.array([fn(*row) for row in zip(*[c.to_pylist() for c in cols])], arrow_type)

    def apply(*columns: Column) -> Column:
        if n_inputs is not None and len(columns) != n_inputs:
            raise ValueError(f"function takes {n_inputs} columns, got {len(columns)}")
        if not columns:
            # a zero-argument function is still called once per row
            return F.udf(lambda: fn(), out_type)()
        return run(*columns)

    return apply


def signature_inputs(signature: str) -> list[str]:
    """Input dtypes of a catalog signature, by position."""
    inputs = json.loads(signature).get("inputs", [])
    return [i["dtype"] for i in sorted(inputs, key=lambda i: i.get("position", 0))]


# --- the built-in helpers, as native expressions ----------------------------------------------

def safe_ratio(a: Column, b: Column) -> Column:
    """``a / b``; null when ``b`` is 0 or null or ``a`` is null (NaN stays NaN)."""
    return F.when(a.isNotNull() & b.isNotNull() & (b != 0), a / b)


def first_present(a: Column, b: Column) -> Column:
    return F.coalesce(a, b)


def min_max_scale(v: Column, lo: Column, hi: Column) -> Column:
    """``(v - lo) / (hi - lo)``; null when v is null, hi is 0 or null, or hi = lo."""
    return F.when(v.isNotNull() & hi.isNotNull() & (hi != 0) & (hi != lo), (v - lo) / (hi - lo))
