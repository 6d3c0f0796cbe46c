"""Values and settings as forms send them: date-times, text dates in charts, order from a sort step, checks on times, SQL texts."""

import datetime as dt

import pytest

from stepframe.functions.udfs import ForbiddenCode, check_code
from stepframe.operators.checks import evaluate_checks


def test_range_checks_on_times_and_on_types_without_a_range(spark):
    rows = spark.sql("select timestamp_ntz'2024-03-01 10:00:00' as at, date'2024-03-01' as day, array(1) as list, 5 as n union all select null, null, null, 7")
    check = lambda k, column, **limits: {"check_id": k, "check_type": "column_range", "config": {"column": column, **limits}}
    checks = [
        check("inside", "at", min="2024-03-01T10:00", max="2024-03-02"), check("late", "at", max="2024-03-01T09:59"), check("day", "day", min="2024-03-01"),
        check("list", "list", min=1), check("n", "n", min=5, max=7),
    ]
    assert {r[0]: r[3] for r in evaluate_checks(rows, checks)} == {"inside": True, "late": False, "day": True, "list": False, "n": True}


def test_class_patterns_may_not_read_attributes():
    with pytest.raises(ForbiddenCode, match="class patterns"):
        check_code("def f(x):\n    match x:\n        case str(__class__=c):\n            return c")
    check_code("def f(x):\n    match x:\n        case str():\n            return x")
