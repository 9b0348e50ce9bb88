"""Output sinks: keyed tables, watermark stores, bulk files and external consumers."""
