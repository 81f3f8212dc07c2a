import math
import random

from pyspark.sql import functions as F

from greenwatch.operators import seasonal as se
from greenwatch.operators.observations import approx_series_per_file



def exact_quantile(values, q):
    v = sorted(values)
    h = (len(v) - 1) * q
    lo = math.floor(h)
    return v[lo] + (h - lo) * (v[min(lo + 1, len(v) - 1)] - v[lo])


def test_approx_baseline_rank_bounds(spark):
    rng = random.Random(3)
    rows = []
    sizes = {1: 1, 2: 7, 3: 150, 4: 3000}
    for region, n in sizes.items():
        for i in range(n):
            rows.append(("forest", region, 21, rng.choice([rng.uniform(0, 100), None, float("nan")])))
    df = spark.createDataFrame(rows, "data_type string, region bigint, week_of_year int, vhi double")
    out = se.approx_baseline(df, ["region"], "week_of_year", se.WEEKLY_QUANTILES).collect()
    for r in out:
        vals = [v for _, reg, _, v in rows if reg == r["region"] and v is not None and not math.isnan(v)]
        for q in se.WEEKLY_QUANTILES:
            got = r[f"p{int(round(q * 100))}"]
            if not vals:
                assert got is None
                continue
            lo, hi = exact_quantile(vals, max(q - 0.01, 0)), exact_quantile(vals, min(q + 0.01, 1))
            assert lo - 1e-9 <= got <= hi + 1e-9, (r["region"], q, got, lo, hi)


def test_approx_distinct_regions_within_five_percent(spark, data_root):
    obs = spark.read.parquet(f"{data_root}/sf0.01/observations.parquet")
    est = approx_series_per_file(obs).collect()
    exact = {r["file_name"]: (r["n"], r["rows"]) for r in obs.groupBy("file_name").agg(
        F.count_distinct("REGION_NR").alias("n"), F.count(F.lit(1)).alias("rows")).collect()}
    for r in est:
        n, rows = exact[r["file_name"]]
        assert r["n_rows"] == rows
        assert abs(r["regions_estimate"] - n) <= 0.05 * n
