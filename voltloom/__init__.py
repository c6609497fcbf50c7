"""Spark jobs for power-distribution telemetry: meters, transformers, outages and bills."""
