"""Text written by users runs only as far as it is meant to. All snippets here are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from stepframe.functions import udfs


@pytest.mark.parametrize("body", [
    "re.enum.sys.modules['os'].getcwd()",
    "'{0.__globals__}'.format(re.sub)",
    "(x for x in s).gi_frame.f_builtins",
    "s.__class__",
    "eval('1')",
])
def test_declared_code_cannot_leave_its_function(body):
    with pytest.raises(udfs.ForbiddenCode):
        udfs.compile_function(f"import re\ndef f(s):\n    return {body}")


def test_declared_functions_get_exact_integers(spark):
    same = udfs.declared_udf("import re\nfrom re import sub\ndef f(n):\n    return None if n is None else sub('^', '=', str(n))", "String", 1)
    rows = spark.createDataFrame([(9007199254740993,), (None,)], "n long").coalesce(1)
    assert [r[0] for r in rows.select(same(F.col("n"))).collect()] == ["=9007199254740993", None]
