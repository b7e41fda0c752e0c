"""Sources and sinks: stored tables, raw REST payloads, requests and reports."""
