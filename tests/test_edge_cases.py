"""Edge cases: rounding ties, casts, duplicate keys, NULL users, awkward names, missing tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sendlens import functions as SF
from sendlens.config import Selection
from sendlens.operators import reports
from sendlens.plans import build, jobs
from tests import golden

J, F2 = dt.date(2025, 1, 1), dt.date(2025, 2, 1)


def _one(spark, expr, value, dtype):
    return spark.createDataFrame([(value,)], f"x {dtype}").select(expr(F.col("x")).alias("y")).first().y


def test_lenient_counter_parsing(spark):
    texts = [" 2 ", "1.0", "2.5", "1e2", "", "n/a", "3000000000", "-0.5", None]
    df = spark.createDataFrame([(t,) for t in texts], "x string")
    got = [r.y for r in df.select(SF.lenient_int("x").alias("y")).collect()]
    assert got == [2, 1, 3, 100, None, None, None, -1, None]


def test_strict_time_cast_fails_on_bad_text(spark):
    df = spark.createDataFrame([("2025-01-01 10:00:00",), ("soon",)], "x string")
    with pytest.raises(Exception, match="invalid timestamp"):
        df.select(SF.strict_timestamp("x", df.schema["x"].dataType)).collect()


def test_cost_ties_round_half_away(spark):
    assert _one(spark, SF.channel_cost, 187_500, "long") == 1937
    assert _one(spark, SF.platform_cost, 150_000, "long") == 2161
    assert _one(spark, SF.channel_cost_float, 1_000_000, "long") == 10328
    assert _one(spark, SF.platform_cost_float, 0, "long") == 500


def test_two_tie_rules(spark):
    df = spark.createDataFrame([(1, 16)], "n long, d long")
    row = df.select(SF.percent("n", "d").alias("a"), SF.percent_half_even("n", "d").alias("b")).first()
    assert (row.a, row.b) == (6.3, 6.2)


def test_exact_mean_of_shares(spark):
    df = spark.createDataFrame([(67, 2), (5, 2), (1, 0)], "s long, n long")
    assert [r.m for r in df.select(SF.exact_mean_tenths("s", "n").alias("m")).collect()] == [3.4, 0.3, None]


def test_zero_denominator_gives_null(spark):
    df = spark.createDataFrame([(0, 0)], "n long, d long")
    assert df.select(SF.percent("n", "d").alias("p")).first().p is None


def test_bands_at_their_edges(spark):
    df = spark.createDataFrame([(d,) for d in (None, 0, 1, 10, 11)], "d long")
    assert [r.b for r in df.select(SF.activity_band("d").alias("b")).collect()] == ["0", "0", "1-10", "1-10", ">10"]
    df = spark.createDataFrame([(n,) for n in (1, 4, 5, 10, 11)], "n long")
    assert [r.b for r in df.select(SF.frequency_band("n").alias("b")).collect()] == ["low", "low", "med", "med", "high"]


def test_duplicate_mapping_multiplies_messages_not_users(spark, tmp_path):
    tables = golden.write_tables(spark, str(tmp_path), mapping=golden.MAPPING + [("b2", "Beta")])
    jan = [r for r in jobs.monthly_metrics(spark, tables).collect() if r.month == J][0]
    assert (jan.sent, jan.delivered) == (35, 23)
    beta = [r for r in jobs.funnel_by_product(spark, tables).collect() if r.month == J and r.product == "Beta"][0]
    assert (beta.sent, beta.delivered) == (1, 1)


def test_only_null_users(spark, tmp_path):
    msgs = [(1, None, "b1", "welcome", "2025-03-03 10:00:00", "ok", "0", "0")]
    tables = golden.write_tables(spark, str(tmp_path), messages=msgs)
    funnel = jobs.funnel_by_product(spark, tables).collect()
    assert [tuple(r)[2:] for r in funnel] == [(0, 0, 0, None, None)]
    nva = jobs.nudge_vs_activity(spark, tables).collect()
    assert [(r.active_bucket, r.users, r.low_freq) for r in nva] == [("0", 1, 1)]


def test_null_time_is_a_null_month_sorted_last(spark, tmp_path):
    msgs = golden.MESSAGES + [(1, "u8", "b1", "welcome", None, "ok", "0", "0")]
    tables = golden.write_tables(spark, str(tmp_path), messages=msgs)
    months = [r.month for r in jobs.monthly_overview(spark, tables).collect()]
    assert months[-1] is None and months[:-1] == sorted(months[:-1])


def test_cost_basis_users_not_messages(spark, tmp_path):
    msgs = [(1000, "u1", "b1", "blast", "2025-02-10 10:00:00", "ok", "0", "0")]
    tables = golden.write_tables(spark, str(tmp_path), messages=msgs)
    assert jobs.monthly_metrics(spark, tables).first().channel_cost == 10
    sel = Selection(months=(F2,), products=None)
    assert jobs.campaign_report(spark, tables, sel).first().cost == 0


def test_awkward_product_names(spark, tmp_path):
    mapping = [("b1", "O'Neil"), ("b2", "Total"), ("b3", "O'Neil")]
    tables = golden.write_tables(spark, str(tmp_path), mapping=mapping)
    rows = jobs.funnel_report(spark, tables, Selection(months=(J, F2), products=None)).collect()
    assert [r.product for r in rows] == ["O'Neil", "Total", "Total"]
    assert rows[-1].sent == sum(r.sent for r in rows[:-1])
    sel = Selection(months=(J,), products=("O'Neil",))
    assert jobs.campaign_report(spark, tables, sel).count() == 2


def test_missing_sent_totals_falls_back(spark, tmp_path):
    tables = golden.write_tables(spark, str(tmp_path), totals=None)
    rows = jobs.monthly_overview(spark, tables).collect()
    assert all(r.sent_total == r.delivered for r in rows)


def test_repeated_month_in_lookup_fails(spark, tmp_path):
    overrides = golden.OVERRIDES + [(J, 7)]
    tables = golden.write_tables(spark, str(tmp_path), overrides=overrides)
    with pytest.raises(Exception, match="more than once"):
        jobs.monthly_overview(spark, tables).collect()


def test_missing_required_column_fails(spark, tmp_path):
    tables = golden.write_tables(spark, str(tmp_path))
    raw = spark.read.parquet(f"{tables}/message_log.parquet").drop("link_clicks")
    with pytest.raises(ValueError, match="link_clicks"):
        build.staging.stage_messages(raw)


def test_engagement_share_is_unrounded(spark):
    mart = spark.createDataFrame(
        [(J, "A", "0", 1, 1, 0, 0), (J, "A", ">10", 2, 0, 0, 2)],
        "month date, product string, active_bucket string, users long, low_freq long, med_freq long, high_freq long",
    )
    rows = reports.engagement_report(mart, None, None).collect()
    assert [r.share_pct for r in rows] == [pytest.approx(100 / 3), None, pytest.approx(200 / 3)]


def test_month_labels_round_trip(spark):
    df = spark.createDataFrame([(dt.date(2025, 5, 1),), (None,)], "m date")
    rows = df.select(SF.month_label("m", "long").alias("l")).select(
        "l", SF.month_from_label("l").alias("back")
    ).collect()
    assert [(r.l, r.back) for r in rows] == [("May 2025", dt.date(2025, 5, 1)), (None, None)]
    bad = spark.createDataFrame([("Mayo 2025",)], "l string").select(SF.month_from_label("l")).first()[0]
    assert bad is None


def test_overview_text(spark, tmp_path):
    tables = golden.write_tables(spark, str(tmp_path))
    rows = jobs.monthly_overview_text(spark, tables).collect()
    assert tuple(rows[0])[1:] == ("Jan 25", "1.0M", "$10,328", "$11,570", "1.2M")
    assert tuple(rows[-1])[2:] == ("0.0M", "$0", "$500", "0.0M")


def test_band_labels(spark):
    df = spark.createDataFrame([("0",), ("1-10",), (">10",), ("other",)], "b string")
    assert [r.l for r in df.select(SF.activity_label("b").alias("l")).collect()] == [
        "Inactive (0 Days)",
        "Active (1-10 Days)",
        "Highly Active (>10 Days)",
        None,
    ]
