"""Readers: tables, text, CSV, JSON, LIBSVM, JDBC, collections and message logs."""

from clickweave.sources.files import (
    table_path, read_table, read_lines, read_partitioned, read_csv_positional,
    read_csv_header, read_json, read_libsvm, read_jdbc, read_documents,
    read_line_stream, read_json_stream, stream_files,
)
from clickweave.sources.messages import (
    MESSAGE_SCHEMA, read_messages, read_message_stream, project_messages, topic_values,
)

__all__ = [
    "table_path", "read_table", "read_lines", "read_partitioned", "read_csv_positional",
    "read_csv_header", "read_json", "read_libsvm", "read_jdbc", "read_documents",
    "read_line_stream", "read_json_stream", "stream_files",
    "MESSAGE_SCHEMA", "read_messages", "read_message_stream", "project_messages",
    "topic_values",
]
