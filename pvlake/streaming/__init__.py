"""Structured Streaming jobs over landed responses and topics."""
