"""Subtotals by segment and unusual days, on small made-up rows worked out by hand."""

import datetime as dt

from visitflow.operators.outliers import unusual_category_days
from visitflow.operators.stats import session_stats_by_segment

DAY = dt.date(2026, 3, 1)


def test_every_mix_and_subtotal_is_counted(spark):
    sessions = spark.createDataFrame(
        [(25, "Rome", "Male", 2, 1), (29, "Rome", "m", 5, 2), (0, None, "", 2, 1), (199, "Oslo", " FEMALE", 2, 1)],
        "age int, city string, sex string, visit_length long, step_length long")
    rows = session_stats_by_segment(sessions).collect()
    found = {tuple(r[:4]): r["session_count"] for r in rows}
    assert len(found) == len(rows)
    assert found[("", None, None, None)] == 4
    assert found[("age_band", 20, None, None)] == found[("age_band", None, None, None)] == 2
    assert found[("sex", None, None, "male")] == 2 and found[("sex", None, None, None)] == 1
    assert found[("city", None, None, None)] == 1
    assert found[("age_band, city, sex", 20, "Rome", "male")] == 2
    assert found[("city, sex", None, "Oslo", "female")] == 1
    total = next(r for r in rows if r["grouped_by"] == "")
    assert (total["1s_3s"], total["4s_6s"]) == (0.75, 0.25)
    assert session_stats_by_segment(sessions.where("false")).count() == 0


def test_only_the_odd_days_are_reported(spark):
    """Category 1 jumps on one day and 2 stops on another; a day with ten times the visitors is no news."""
    clicks = {(d, c): 200 for d in range(20) for c in range(1, 13)}
    clicks |= {(5, c): 2000 for c in range(1, 13)}
    clicks[8, 1] = 400
    del clicks[12, 2]
    daily = spark.createDataFrame([(DAY + dt.timedelta(d), c, n) for (d, c), n in clicks.items()],
                                  "day date, category_id long, click_count long")
    found = {((r["day"] - DAY).days, r["category_id"]): r["deviation"] for r in unusual_category_days(daily).collect()}
    assert found.keys() == {(8, 1), (12, 2)}
    assert found[8, 1] > 0 > found[12, 2]
    assert unusual_category_days(daily.where("false")).count() == 0
