"""Runnable jobs: each takes a Spark session and the folder of raw tables.

A job reads the raw tables, runs its plan, stores what it must store in
the shared workspace and returns the resulting DataFrame.
"""
