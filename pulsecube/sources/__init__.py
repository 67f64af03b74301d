"""Readers of the event tables, the tab-separated export and the summary table."""

from pulsecube.sources.summary_table import (
    append_days,
    create_summary_table,
    latest_loaded_day,
    read_summary_table,
    overwrite_days,
    replace_days,
)
from pulsecube.sources.tables import (
    table_path,
    read_cube_history,
    read_events,
    read_feed_actions,
    read_message_actions,
    reject_unusable,
)
from pulsecube.sources.tsv import read_tsv_with_names, write_tsv_with_names
from pulsecube.sources.workspace import run_folder, shared_folder

__all__ = [
    "append_days",
    "create_summary_table",
    "read_cube_history",
    "read_events",
    "read_feed_actions",
    "read_message_actions",
    "latest_loaded_day",
    "read_summary_table",
    "read_tsv_with_names",
    "reject_unusable",
    "overwrite_days",
    "replace_days",
    "run_folder",
    "shared_folder",
    "table_path",
    "write_tsv_with_names",
]
