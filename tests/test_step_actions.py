"""Steps that show or do something: charts, model calls and notifications in a step list, and tabs that read each other."""

import datetime as dt
import json
from collections import defaultdict

import pyarrow as pa
import pytest

from conftest import data_dir
from helpers import duck
from stepframe.jobs import runs_lineage


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_monthly_report_matches_a_direct_computation(spark, sf):
    con, months, scores = duck(data_dir(sf)), defaultdict(lambda: [0, None, 0]), defaultdict(list)
    lines = con.execute("SELECT DISTINCT file_format, file_name, line_no, line FROM landing_lines WHERE file_format <> 'csv' ORDER BY ALL").fetchall()
    arrays, records = defaultdict(list), []
    for kind, name, _, line in lines:
        if kind == "json":
            arrays[name].append(line)
            continue
        try:
            record = json.loads(line)
        except ValueError:
            continue
        if isinstance(record, dict) and isinstance(record.get("user_id"), int | None):
            records.append(record)
    for texts in arrays.values():
        try:
            records += json.loads("\n".join(texts))
        except ValueError:
            pass
    for r in records:
        if r.get("signup_at"):
            month = dt.datetime.fromisoformat(r["signup_at"]).replace(day=1, hour=0, minute=0, second=0)
            months[month][0] += 1
            if r.get("score") is not None:
                scores[month].append(r["score"])
    for month, n in con.execute("SELECT date_trunc('month', event_at)::timestamp, count(*) FROM dataset_rows WHERE event_at IS NOT NULL GROUP BY 1").fetchall():
        months[month][2] = n
    found = {r.month: r for r in runs_lineage.monthly_file_report(spark, data_dir(sf)).collect()}
    assert set(found) == set(months)
    for month, (signups, _, uploads) in months.items():
        assert (found[month].signups or 0, found[month].uploads or 0) == (signups, uploads)
        assert found[month].mean_score == (pytest.approx(sum(scores[month]) / len(scores[month])) if scores[month] else None)
