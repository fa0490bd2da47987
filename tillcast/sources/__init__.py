"""Readers and writers for input tables, CSV bundles, raw deliveries, reports and tables that support upserts."""
