"""DataFrame-to-DataFrame operators over telemetry, messages and alerts."""
