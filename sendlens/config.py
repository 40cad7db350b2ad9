"""Business constants: tariffs, band edges, band labels and the standard selection.

These are the values the reports are defined with. Functions take them as
keyword defaults so that a caller can price or band differently.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass
from decimal import Decimal

# Channel tariff: 96% of delivered volume at $0.0107 and 4% at $0.0014.
CHANNEL_SHARE_FULL = 0.96
CHANNEL_RATE_FULL = 0.0107
CHANNEL_SHARE_REDUCED = 0.04
CHANNEL_RATE_REDUCED = 0.0014
# The same tariff blended to one exact price per delivered message.
CHANNEL_PRICE = Decimal("0.010328")

# Platform tariff: 90% of delivered volume at $0.0123, plus a $500 monthly fee.
PLATFORM_SHARE = 0.90
PLATFORM_RATE = 0.0123
PLATFORM_FEE = 500
# The same tariff blended to one exact price per delivered message.
PLATFORM_PRICE = Decimal("0.01107")

# Activity bands by distinct active days in a month: 0, 1 to 10, more than 10.
ACTIVE_MAX_DAYS = 10
# Activity band codes, in display order.
ACTIVITY_BANDS = ("0", "1-10", ">10")
# Display label of each activity band code, in the same order.
ACTIVITY_LABELS = ("Inactive (0 Days)", "Active (1-10 Days)", "Highly Active (>10 Days)")
# Short names of the activity bands used in share column names.
ACTIVITY_SHORT = ("inactive", "active", "high")

# Frequency bands by messages per user, month and product: 1 to 4, 5 to 10, more than 10.
LOW_MAX_NUDGES = 4
MED_MAX_NUDGES = 10
FREQUENCY_BANDS = ("low", "med", "high")

# Product given to messages whose account has no mapped product.
UNKNOWN_PRODUCT = "Unknown"
# Label of the grand-total row in the funnel report.
TOTAL_LABEL = "Total"

# The twelve share columns of campaign_perf, in column order.
SHARE_COLUMNS = ("inactive_pct", "active_pct", "high_pct") + tuple(
    f"{a}_{f}" for a in ACTIVITY_SHORT for f in FREQUENCY_BANDS
)


@dataclass(frozen=True)
class Selection:
    """Months and products chosen for a report; None means everything available."""

    months: tuple[_dt.date, ...] | None = None
    products: tuple[str, ...] | None = None


# The dashboard's standard selection: February, April and May 2025 for three products.
STANDARD_SELECTION = Selection(
    months=(_dt.date(2025, 2, 1), _dt.date(2025, 4, 1), _dt.date(2025, 5, 1)),
    products=("ReadAlong", "NumberNest", "Kids' Corner"),
)
