"""Source tables and SQL-file queries."""

from stockframe.sources.sql_files import bind_params, run_sql_file, sql_file_query
from stockframe.sources.tables import SCHEMAS, read_table, register_tables, table_path

__all__ = [
    "SCHEMAS",
    "bind_params",
    "read_table",
    "register_tables",
    "run_sql_file",
    "sql_file_query",
    "table_path",
]
