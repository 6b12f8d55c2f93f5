"""Inputs: typed tables, a caller's SQL query, landed delimited text files."""

from feedkit.sources.files import read_landed_lines
from feedkit.sources.query import read_jdbc_query, read_query
from feedkit.sources.tables import read_table, read_table_stream

__all__ = ["read_table", "read_table_stream", "read_query", "read_jdbc_query", "read_landed_lines"]
