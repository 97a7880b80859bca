"""A Spark lakehouse for the access telemetry of a reverse proxy."""
