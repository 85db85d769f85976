"""Structured Streaming landing of the client event stream."""
