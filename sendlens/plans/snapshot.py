"""The dashboard snapshot: the four reports for one selection, from stored marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendlens import config as C
from sendlens.operators import reports
from sendlens.plans.build import current_marts
from sendlens.sources import readers, workspace
from sendlens.sources.store import Store

REPORT_NAMES = ("monthly_overview", "funnel_report", "engagement_report", "campaign_report")


def write_reports(
    spark: SparkSession,
    marts_dir: str,
    overrides: DataFrame,
    sent_totals: DataFrame | None,
    reports_dir: str,
    selection: C.Selection = C.STANDARD_SELECTION,
) -> DataFrame:
    """Compute the four reports from the stored marts and write them together; returns (report, row_count).

    Each report is written as a single ordered file (reports are a few
    hundred rows at most), so readers see the stated row order.
    """
    def mart(name: str) -> DataFrame:
        return readers.read_mart(spark, marts_dir, name)

    out = {
        "monthly_overview": reports.monthly_overview(mart("monthly_metrics"), overrides, sent_totals),
        "funnel_report": reports.funnel_report(mart("funnel_by_product"), selection.months),
        "engagement_report": reports.engagement_report(
            mart("nudge_vs_activity"), selection.months, selection.products
        ),
        "campaign_report": reports.campaign_report(
            mart("campaign_perf"), selection.months, selection.products
        ),
    }
    store = Store(spark, reports_dir)
    written = store.replace({name: df.coalesce(1) for name, df in out.items()})
    parts = [
        store.read(n, written)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(n).alias("report"), "row_count")
        for n in REPORT_NAMES
    ]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def dashboard_snapshot(
    spark: SparkSession,
    source_dir: str,
    marts_dir: str | None = None,
    reports_dir: str | None = None,
    selection: C.Selection = C.STANDARD_SELECTION,
) -> DataFrame:
    """Write the four dashboard reports for ``selection`` from stored marts.

    ``source_dir`` holds the two monthly lookup tables (a missing
    ``sent_totals`` falls back without error). When ``marts_dir`` is not
    given, the marts kept for ``source_dir`` are used, and built first if
    its raw tables have changed since.
    """
    marts_dir = marts_dir or current_marts(spark, source_dir)
    reports_dir = reports_dir or workspace.default_output_dir(spark, source_dir, "reports")
    return write_reports(
        spark,
        marts_dir,
        readers.read_delivery_overrides(spark, source_dir),
        readers.read_sent_totals(spark, source_dir),
        reports_dir,
        selection,
    )
