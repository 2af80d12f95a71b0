"""Readers and writers for telemetry tables, archives and message streams."""
