"""Log sources: captured-line tables and raw JSON-lines folders."""

from .logs import (CapturedLogs, LINES_SCHEMA, LISTING_SCHEMA, STATS_SCHEMA, list_log_files,
                   scan_jsonl, scan_log_folder, scan_stats_documents)
from .selection import select_log_files

__all__ = ["CapturedLogs", "LINES_SCHEMA", "LISTING_SCHEMA", "STATS_SCHEMA", "list_log_files",
           "scan_jsonl", "scan_log_folder", "scan_stats_documents", "select_log_files"]
