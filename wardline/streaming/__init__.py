"""Streaming and incremental jobs over vital-sign readings."""
