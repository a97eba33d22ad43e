"""DataFrame -> DataFrame operators of the monitor, keyed by entity."""
