"""DataFrame -> DataFrame operators: validation, alerts, lookups, windows, detectors and reports."""
