"""Models and pattern mining over request telemetry."""
