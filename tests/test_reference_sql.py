"""Every query with a reference SQL statement returns the same rows as DuckDB running it.

Runs on the sf0.01 tables and on the odd tables (NULLs, repeated rows and
repeated keys). Reports with a stated order are compared in order.
"""

from __future__ import annotations

import pytest

from sendlens.plans import build, jobs, outcomes, reference_sql, reference_sql_names, snapshot
from tests.compare import assert_same_rows, duck_rows

ORDERED = {
    "monthly_overview",
    "monthly_overview_text",
    "engagement_report_text",
    "engagement_report",
    "engagement_stack",
    "available_months",
    "available_products",
}


# A month listed twice in a monthly lookup table fails these jobs; the odd
# tables repeat a month in sent_totals.
FAILS_ON_ODD = {"monthly_overview", "monthly_overview_text", "dashboard_snapshot"}


def _query(name):
    if name == "dashboard_snapshot":
        return snapshot.dashboard_snapshot
    if name.startswith("stage_") or name == "build_campaign_marts":
        return getattr(build, name)
    return getattr(jobs, name, None) or getattr(outcomes, name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", reference_sql_names())
def test_matches_reference_sql(spark, data_root, folder, name):
    tables = f"{data_root}/{folder}"
    if folder == "odd" and name in FAILS_ON_ODD:
        with pytest.raises(Exception, match="more than once"):
            _query(name)(spark, tables).collect()
        return
    df = _query(name)(spark, tables)
    cols, expected = duck_rows(reference_sql(name), tables)
    assert df.columns == cols
    assert_same_rows(df.collect(), expected, ordered=name in ORDERED)
