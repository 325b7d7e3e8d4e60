"""Data sources and sinks: landing zone files, stored tables and the shared workspace.

Paths are strings that Spark can resolve, so any Hadoop-compatible file system is supported.
"""
