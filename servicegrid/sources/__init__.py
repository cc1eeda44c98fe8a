"""Declared-schema reads and writes of landed logs and stored tables."""
