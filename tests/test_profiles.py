"""Weekly serving profiles: exact figures, sketch errors, and growth by late arrivals."""

import math
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from cadence.operators.profiles import weekly_figures
from cadence.plans.profile_jobs import PROFILE_SERVING_WEEKS_SQL, profile_serving_weeks, refresh_profiles


def exact(path):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW request_log AS SELECT * FROM read_parquet('{path}/request_log.parquet')")
    cursor = con.execute(PROFILE_SERVING_WEEKS_SQL)
    names = [d[0] for d in cursor.description]
    rows = [dict(zip(names, r, strict=True)) for r in cursor.fetchall()]
    return {(r["model"], r["week"], r["feature"]): r for r in rows}


def check(rows, path):
    want = exact(path)
    assert len(rows) == len(want)
    for got in rows:
        e = want[got["model"], got["week"], got["feature"]]
        assert (got["count"], got["missing"]) == (e["count"], e["missing"])
        for name in ("mean", "std_dev", "min", "max"):
            assert got[name] == e[name] or math.isclose(got[name], e[name], rel_tol=1e-9), (name, got, e[name])
        numbers, words = e["numbers"] or [], e["words"] or []
        for name, q in (("p25", 0.25), ("median", 0.5), ("p75", 0.75)):
            v = got[name]
            assert (v is None) == (not numbers)
            if numbers:
                assert v in numbers
                assert sum(x < v for x in numbers) <= (q + 0.01) * len(numbers)
                assert sum(x <= v for x in numbers) >= (q - 0.01) * len(numbers)
        if not words:
            assert got["distinct"] is None and got["frequent"] is None
            continue
        counts = Counter(words)
        assert abs(got["distinct"] - len(counts)) <= 0.05 * len(counts)
        assert got["frequent"] == sorted(got["frequent"])
        assert {w for w, c in counts.items() if c >= 0.01 * len(words)} <= set(got["frequent"])
        assert all(counts[w] >= 0.005 * len(words) for w in got["frequent"])


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_weeks_agree_with_one_pass_over_all_requests(spark, folder, request):
    path = request.getfixturevalue(folder)
    check(profile_serving_weeks(spark, path).collect(), path)


def test_late_requests_renew_their_day(spark, small_dir, tmp_path):
    log = spark.read.parquet(f"{small_dir}/request_log.parquet")
    root = str(tmp_path / "profiles")
    for until in ("2026-10-08 12:00:00", "2026-10-08 23:00:00", "2026-10-20 00:00:00"):
        refresh_profiles(spark, log.where(F.col("logged_at") <= F.lit(until).cast("timestamp")), root)
    refresh_profiles(spark, log, root)
    check(weekly_figures(refresh_profiles(spark, log, root)).collect(), small_dir)
    assert weekly_figures(refresh_profiles(spark, log.limit(0), str(tmp_path / "none"))).count() == 0
