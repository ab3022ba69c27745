"""Readers of landed files, stored tables and relational sources."""

from starforge.sources.jdbc import read_jdbc
from starforge.sources.landing import (
    LANDING_COLUMNS,
    LANDING_SCHEMA,
    read_landing,
    register_landing,
    relative_source,
    slice_glob,
    with_file_lineage,
)
from starforge.sources.tables import (
    create_empty,
    init_layer,
    list_tables,
    log_stage,
    merge_partitions,
    partition_value,
    read_table,
    register_external,
    replace_table,
    table_exists,
    truncate_table,
    write_table,
)

__all__ = [
    "LANDING_COLUMNS", "LANDING_SCHEMA", "create_empty", "init_layer", "list_tables", "log_stage",
    "register_external", "merge_partitions",
    "partition_value", "read_jdbc", "read_landing", "read_table", "register_landing",
    "relative_source", "replace_table", "slice_glob", "table_exists", "truncate_table",
    "with_file_lineage", "write_table",
]
