"""The dashboard's reports, read from stored marts.

Each function takes (spark, source_dir) and, where users choose, a selection. The first report after
the logs in ``source_dir`` have changed builds the marts anew; all others read the marts alone.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from sendlens.plans import jobs
from sendlens.plans.build import current_marts


def _served(report: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    @wraps(report)
    def serve(spark: SparkSession, source_dir: str, *selection) -> DataFrame:
        return report(spark, source_dir, *selection, marts_dir=current_marts(spark, source_dir))

    return serve


monthly_overview = _served(jobs.monthly_overview)
funnel_report = _served(jobs.funnel_report)
engagement_report = _served(jobs.engagement_report)
campaign_report = _served(jobs.campaign_report)
available_months = _served(jobs.available_months)
available_products = _served(jobs.available_products)
engagement_stack = _served(jobs.engagement_stack)
engagement_by_month = _served(jobs.engagement_by_month)
funnel_month_over_month = _served(jobs.funnel_month_over_month)
monthly_overview_text = _served(jobs.monthly_overview_text)
funnel_report_text = _served(jobs.funnel_report_text)
engagement_report_text = _served(jobs.engagement_report_text)
campaign_report_text = _served(jobs.campaign_report_text)
