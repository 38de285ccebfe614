"""Readers and writers: raw tables, the landing stage, exports, JDBC and node responses."""
