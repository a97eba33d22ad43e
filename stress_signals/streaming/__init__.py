"""Structured Streaming versions of the monitor: incremental alerts, decoding and fetch health."""
