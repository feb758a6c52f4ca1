"""Writers for published datasets, exports and incremental histories.

Every writer is idempotent: running a job twice leaves the same files.
"""

from ledgerscope.sinks.writers import (history_insert_if_absent, latest_snapshot, publish_dated,
                                       read_or_empty, replace_snapshot, write_csv_export,
                                       write_keyed_json, write_long_keyed_json, write_series_document,
                                       write_table)

__all__ = ["history_insert_if_absent", "latest_snapshot", "publish_dated", "read_or_empty",
           "replace_snapshot", "write_csv_export", "write_keyed_json", "write_long_keyed_json",
           "write_series_document", "write_table"]
