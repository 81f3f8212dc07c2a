from hypothesis import given, settings, strategies as st

from greenwatch.functions.classes import THRESHOLDS
from greenwatch.operators import segments as sg

values = st.floats(min_value=0, max_value=100, allow_nan=False).map(lambda v: round(v, 3))


near = st.sampled_from([b + d for b in THRESHOLDS for d in (-1e-14, 0.0, 1e-14)])
heights = st.one_of(values, near)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 52), st.integers(1, 4), heights, heights), min_size=100, max_size=300))
def test_pieces_cover_pairs(spark, pairs):
    rows = [(i, w, w + step, a, b) for i, (w, step, a, b) in enumerate(pairs)]
    df = spark.createDataFrame(rows, "region bigint, week_of_year int, week_of_year_end int, vhi double, vhi_end double")
    pieces = sg.classified_segments(df).collect()
    by_pair = {}
    for p in pieces:
        by_pair.setdefault(p["region"], []).append(p)
    for region, w, w_end, a, b in rows:
        got = sorted(by_pair[region], key=lambda p: p["week_of_year"])
        crossed = [t for t in THRESHOLDS if min(a, b) < t < max(a, b)]
        assert len(got) == len(crossed) + 1
        assert got[0]["week_of_year"] == w and got[-1]["week_of_year_end"] == w_end
        assert got[0]["vhi"] == a and got[-1]["vhi_end"] == b
        for left, right in zip(got, got[1:]):
            assert left["week_of_year_end"] == right["week_of_year"] and left["vhi_end"] == right["vhi"]
        for p in got:
            assert not any(min(p["vhi"], p["vhi_end"]) < t < max(p["vhi"], p["vhi_end"]) for t in THRESHOLDS)
