"""Readers for database tables, dated text files and workbooks."""
