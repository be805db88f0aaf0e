"""Readers: landed tables, topics (batch and stream), JDBC queries and the history service."""
