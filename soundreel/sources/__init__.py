"""Table schemas, readers and writers."""

from soundreel.sources.schemas import TABLE_SCHEMAS
from soundreel.sources.sinks import (
    append_batch,
    append_rows,
    current_folders,
    is_committed,
    mark_done,
    new_attempt,
    new_run_dir,
    path_exists,
    publish_batch,
    publish_version,
    published,
    read_marker,
    read_published,
    table_state,
    upsert_by_key,
    work_root,
    write_new_table,
    write_table,
    write_version,
)
from soundreel.sources.tables import Catalog, scan_collection, scan_projected, table_path

__all__ = [
    "TABLE_SCHEMAS",
    "Catalog",
    "append_batch",
    "append_rows",
    "current_folders",
    "is_committed",
    "mark_done",
    "new_attempt",
    "new_run_dir",
    "path_exists",
    "publish_batch",
    "publish_version",
    "published",
    "read_marker",
    "read_published",
    "scan_collection",
    "scan_projected",
    "table_path",
    "table_state",
    "upsert_by_key",
    "work_root",
    "write_new_table",
    "write_table",
    "write_version",
]
