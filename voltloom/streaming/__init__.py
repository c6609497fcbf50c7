"""Structured Streaming: sinks, watermarked transformations and upsert-based live tables."""
