"""Reading the raw inputs and stored marts, writing outputs, and the shared work folder."""

from sendlens.sources.readers import (
    read_account_products,
    read_delivery_overrides,
    read_mart,
    read_message_log,
    read_optional_table,
    read_sent_totals,
    read_table,
    read_user_activity,
    scan_partitioned_messages,
)
from sendlens.sources.schemas import require_columns
from sendlens.sources.workspace import new_work_dir, remove_own_dir, work_root
from sendlens.sources.store import Store

__all__ = [
    "Store",
    "new_work_dir",
    "read_account_products",
    "read_delivery_overrides",
    "read_mart",
    "read_message_log",
    "read_optional_table",
    "read_sent_totals",
    "read_table",
    "read_user_activity",
    "remove_own_dir",
    "require_columns",
    "scan_partitioned_messages",
    "work_root",
]
