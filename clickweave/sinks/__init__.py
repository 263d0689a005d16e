"""Writers: text, partitioned Parquet, JDBC, catalog tables, collections,
message topics and cell stores."""

from clickweave.sinks.files import (
    write_lines, write_partitioned, replace_partition, write_jdbc, save_table,
    write_documents, write_routed, write_messages, overwrite_batch, delete_where_jdbc,
)

__all__ = [
    "write_lines", "write_partitioned", "replace_partition", "write_jdbc", "save_table",
    "write_documents", "write_routed", "write_messages", "overwrite_batch", "delete_where_jdbc",
]
