"""Plan shape: filters reach the Parquet scan, only needed columns are read,
and no Python UDF or cartesian product appears."""

import contextlib
import io

from greenwatch.plans import observations, seasonal


def plan_text(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_flagship_pushes_filters_and_prunes(spark, data_root):
    df = seasonal.weekly_vs_history(spark, f"{data_root}/sf0.001", current_year=2026)
    text = plan_text(df)
    pushed = [line for line in text.split("\n") if "PushedFilters" in line]
    assert len(pushed) == 1 and "Join" not in text and text.count(") Exchange\n") == 2
    assert all("GreaterThan(availability_percentage,40.0)" in line for line in pushed)
    assert all("LessThan(date,2027-01-01" in line for line in pushed)
    assert "published_at" not in text.split("ReadSchema:")[1].split("\n")[0]
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text
