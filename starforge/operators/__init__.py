"""Generic DataFrame operators, free of any one data domain."""

from starforge.operators.analytics import (
    count_rows,
    group_counts,
    last_rows,
    preview,
    previous_in_order,
    stats_by,
    top_k,
)
from starforge.operators.columns import derive, map_columns, with_audit
from starforge.operators.calendar import CALENDAR_COLUMNS, calendar_columns, dim_calendar
from starforge.operators.dedupe import distinct_rows, latest_per_key
from starforge.operators.dimensions import DimensionSpec, load_dimension, members, new_members
from starforge.operators.history import reload_history, scd2, version_starts
from starforge.operators.joins import attach_key, combine, drop_members, join_on, keep_members, lookup, resolve_keys
from starforge.operators.keys import assign_dense_keys, assign_sparse_keys, max_key
from starforge.operators.merge import (
    all_equal,
    apply_actions,
    classify_actions,
    delete_rows,
    insert_missing,
    merge_by_content,
    source_col,
    tag_actions,
    truncate,
    update_rows,
    upsert,
    upsert_with_assignments,
)
from starforge.operators.quality import drop_marked, flag_rejects, keep_matching, keep_valid, mark_invalid

__all__ = [
    "CALENDAR_COLUMNS", "DimensionSpec", "apply_actions", "resolve_keys", "tag_actions", "derive", "last_rows", "map_columns", "preview", "with_audit", "all_equal", "assign_dense_keys", "assign_sparse_keys",
    "attach_key", "calendar_columns", "classify_actions", "combine", "count_rows", "delete_rows",
    "dim_calendar", "distinct_rows", "drop_marked", "drop_members", "flag_rejects", "group_counts",
    "insert_missing", "join_on", "keep_matching", "keep_members", "keep_valid", "latest_per_key",
    "load_dimension", "lookup", "mark_invalid", "max_key", "members", "merge_by_content",
    "new_members", "previous_in_order", "reload_history", "scd2", "source_col", "stats_by", "top_k",
    "truncate", "update_rows", "upsert", "version_starts",
]
