"""Runnable jobs: each takes a Spark session and an input folder and returns a DataFrame."""
