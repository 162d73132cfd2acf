"""Earned premium: a policy worked out by hand."""

import datetime as dt

from tidemark.plans.premium import earned_premium


def test_restated_and_renewed_terms_count_each_day_once(spark):
    day = dt.date.fromisoformat
    rows = [
        (1, "Auto", 366.0, day("2024-01-01"), day("2024-12-31"), 1),  # 1 a day, until the restated term takes over
        (1, "Auto", 60.0, day("2024-01-31"), day("2024-02-29"), 2),   # 30 days of 2 each
        (1, "Home", None, day("2024-12-31"), day("2025-01-01"), 3),   # shares New Year's Eve; no premium
        (2, None, 5.0, day("2024-01-05"), day("2024-01-05"), 1),
        (3, "Auto", 5.0, day("2024-01-05"), day("2024-01-04"), 1),    # reversed
        (3, "Auto", 5.0, None, day("2024-01-04"), 1)]
    got = earned_premium(spark.createDataFrame(
        rows, "policyid long, coveragetype string, premium double, startdate date, enddate date, _batch int"))
    got = {(str(r.month), r.coveragetype): (r.policy_days, round(r.earned_premium, 9)) for r in got.collect()}
    expected = {(f"2024-{m:02}-01", "Auto"): (d, float(d)) for m, d in
                zip(range(3, 12), (31, 30, 31, 30, 31, 31, 30, 31, 30))}
    assert got == expected | {
        ("2024-01-01", "Auto"): (31, 32.0), ("2024-02-01", "Auto"): (29, 58.0), ("2024-12-01", "Auto"): (30, 30.0),
        ("2024-12-01", "Home"): (1, 0.0), ("2025-01-01", "Home"): (1, 0.0), ("2024-01-01", None): (1, 5.0)}
