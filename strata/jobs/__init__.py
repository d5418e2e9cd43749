"""Runnable jobs: each takes a Spark session and the folder holding the bronze tables, runs
one piece of the retail flow or one report end to end, and returns its result DataFrame."""
