"""Readers: text logs with line numbers, JSON-line validation, JDBC and SQLite tables."""
