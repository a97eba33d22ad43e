"""Readers for the monitor's tables and decoders for landed API responses."""
