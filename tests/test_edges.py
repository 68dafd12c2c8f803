"""Edge cases of validation, id lists, packed records, shares, buckets and ties."""

import datetime as dt

from pyspark.sql import functions as F

from visitflow.functions.buckets import half_up_share
from visitflow.functions.records import read_field, replace_field
from visitflow.functions.validation import parse_action_time, parse_id_list
from visitflow.operators import categories, ingest, stats, topsessions
from visitflow.schemas import RAW_ACTION_SCHEMA


def test_action_time_forms(spark):
    # Made-up malformed times, one per form the log is known to contain.
    texts = ["2026-03-02 7:03:21", "2026-03-02 07:03:21", "2026-03-02T07:03:21Z", "2026-03-02 07:03:21.123",
             "2026/03/02 07:03:21", "1772444056", "2026-03-02 24:00:00", "2026-02-30 01:00:00", "", "null",
             " 2026-03-02 07:03:21", "2026-3-02 07:03:21", "2026-03-02 007:03:21"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.ts for r in df.select(parse_action_time(F.col("t")).alias("ts")).collect()]
    assert got[0] == got[1] == dt.datetime(2026, 3, 2, 7, 3, 21)
    assert all(v is None for v in got[2:])


def test_id_lists(spark):
    df = spark.createDataFrame([("1,2,",), ("1,1",), (" 3 , x,,4",), ("",), (None,), ("99999999999999999999,5",)],
                               "s string")
    got = [r.ids for r in df.select(parse_id_list("s").alias("ids")).collect()]
    assert got == [[1, 2], [1, 1], [3, 4], [], None, [5]]


def test_quality_outcome_precedence(spark):
    rows = [("2026-02-30", 1, None, 1, "bad", None, None, None, None, None, None, None),
            ("2026-03-02", 1, None, 1, "bad", None, None, None, None, None, None, None),
            ("2026-03-02", 1, "", 1, "bad", None, None, None, None, None, None, None),
            ("2026-03-02", 1, "s", 1, "bad", None, None, None, None, None, None, None),
            ("2026-03-02", 1, "s", 1, "2026-03-02 1:00:00", "", None, None, None, None, None, None)]
    raw = spark.createDataFrame(rows, RAW_ACTION_SCHEMA)
    counts = {r.outcome: r.row_count for r in ingest.action_quality_counts(raw).collect()}
    assert counts == {"bad_date": 1, "null_session": 1, "empty_session": 1, "bad_time": 1, "valid": 1}
    typed = ingest.typed_actions(raw).collect()
    assert len(typed) == 1 and typed[0].search_keyword is None


def test_packed_record_reading(spark):
    df = spark.createDataFrame([("a=1|a=2|b=|c=x=y",)], "record string")
    r = df.select(*[read_field(F.col("record"), f).alias(f) for f in ["a", "b", "c", "d"]]).collect()[0]
    assert (r.a, r.b, r.c, r.d) == ("1", None, None, None)
    odd = spark.createDataFrame([("a=b=",), ("a=",), ("a=b=c",), ("a=|a=c",), ("a=b=c|a=d==",), ("ab=1|a",), ("=x|a==y",), (None,)],
                                "record string")
    assert [r.a for r in odd.select(read_field(F.col("record"), "a").alias("a")).collect()] == [
        "b", None, None, "c", "d", None, None, None]


def test_packed_record_rewrite(spark):
    df = spark.createDataFrame([("a=1|b=2|a=3|",), ("x=1",)], "record string")
    got = [r.out for r in df.select(replace_field(F.col("record"), "a", "9").alias("out")).collect()]
    assert got == ["a=9|b=2|a=3|", "x=1"]


def test_half_up_shares(spark):
    df = spark.createDataFrame([(29, 200), (1, 8), (1, 3), (2, 3), (0, 0)], "c long, n long")
    got = [r.s for r in df.select(half_up_share(F.col("c"), F.col("n")).alias("s")).collect()]
    assert got == [0.15, 0.13, 0.33, 0.67, None]


def test_bucket_edges(spark):
    lengths = [0, 1, 3, 4, 6, 7, 9, 10, 30, 31, 60, 61, 180, 181, 600, 601, 1800, 1801]
    sessions = spark.createDataFrame([(f"s{i}", v, v + 1) for i, v in enumerate(lengths)],
                                     "session_id string, visit_length long, step_length long")
    hist = {r.bucket: r.session_count for r in stats.visit_length_histogram(sessions).collect()}
    assert hist == {"1s_3s": 2, "4s_6s": 2, "7s_9s": 2, "10s_30s": 2, "30s_60s": 2, "1m_3m": 2,
                    "3m_10m": 2, "10m_30m": 2, "30m": 1}
    steps = {r.bucket: r.session_count for r in stats.step_length_histogram(sessions).collect()}
    assert sum(steps.values()) == len(lengths)


def test_category_zero_and_ties(spark):
    # Eleven categories tied on every count; ids decide, and category 0 is a real id.
    rows = [(c, 5, 5, 5) for c in range(11)]
    activity = spark.createDataFrame(rows, "category_id long, click_count long, order_count long, pay_count long")
    top = categories.top_k_categories(activity, 10).orderBy("rank").collect()
    assert [r.category_id for r in top] == list(range(10))
    ranked = categories.rank_categories(activity.repartition(5)).orderBy("rank").collect()
    assert [r.rank for r in ranked] == list(range(1, 12))
    assert [r.category_id for r in ranked] == list(range(11))


def test_top_sessions_tie_break_binary(spark):
    clicks = spark.createDataFrame([(1, "b", 2), (1, "B", 2), (1, "a", 2), (1, "c", 1)],
                                   "category_id long, session_id string, click_count long")
    got = [r.session_id for r in topsessions.top_sessions_per_category(clicks, 2).collect()]
    assert got == ["B", "a"]


def test_touches_keep_repeats(spark):
    rows = [("2026-03-02", 1, "s", 1, "2026-03-02 1:00:00", None, 4, 1, "4,4, 5", "1,1,1", None, None)]
    actions = ingest.typed_actions(spark.createDataFrame(rows, RAW_ACTION_SCHEMA))
    got = sorted((r.category_id, r.kind) for r in categories.explode_category_touches(actions).collect())
    assert got == [(4, "click"), (4, "order"), (4, "order"), (5, "order")]


def test_cheap_guards_equal_the_written_form(spark):
    # Made-up near-miss texts around the two accepted forms.
    import random

    from visitflow.functions.validation import ACTION_TIME_PATTERN, DATE_PATTERN, parse_day

    rng = random.Random(5)
    alphabet = "0123456789-: T/+."
    base = ["2026-03-02 7:03:21", "2026-03-02 07:03:21", "2026-02-28", "2026-03-02 23:59:59"]
    texts = []
    for _ in range(3000):
        t = list(rng.choice(base))
        for _ in range(rng.randint(0, 2)):
            op, i = rng.randint(0, 2), rng.randrange(len(t) + 1)
            if op == 0:
                t.insert(i, rng.choice(alphabet))
            elif op == 1 and i < len(t):
                del t[i]
            elif i < len(t):
                t[i] = rng.choice(alphabet)
        texts.append("".join(t))
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    strict_time = F.when(F.col("t").rlike(ACTION_TIME_PATTERN),
                         F.try_to_timestamp(F.col("t"), F.lit("yyyy-MM-dd H:mm:ss")))
    strict_day = F.when(F.col("t").rlike(DATE_PATTERN), F.try_to_date(F.col("t"), "yyyy-MM-dd"))
    checked = df.select(parse_action_time(F.col("t")).eqNullSafe(strict_time).alias("a"),
                        parse_day(F.col("t")).eqNullSafe(strict_day).alias("b"))
    assert checked.where(~F.col("a") | ~F.col("b")).count() == 0


def test_catalog_tables_read_like_files(spark, sf001):
    from visitflow.sources.tables import catalog_source, read_raw_actions, scan_users

    spark.read.parquet(f"{sf001}/user_info.parquet").createOrReplaceTempView("users_view")
    spark.read.parquet(f"{sf001}/user_visit_action.parquet").createOrReplaceTempView("log_view")
    assert catalog_source(spark, "users_view").count() == scan_users(spark, "users_view").count()
    by_name = read_raw_actions(spark, "log_view", "2026-03-09", "2026-03-09").count()
    by_path = read_raw_actions(spark, f"{sf001}/user_visit_action.parquet", "2026-03-09", "2026-03-09").count()
    assert by_name == by_path > 0


def test_command_line_shows_a_job(spark, sf0001, capsys):
    from visitflow.__main__ import main

    main(["show", "user_value_profile", "--data", sf0001, "--limit", "3"])
    out = capsys.readouterr().out
    assert "attribute" in out and "user_count" in out
