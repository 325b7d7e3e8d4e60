"""Batch jobs that load and maintain the data lake: the bronze, silver and gold layers and their corrections."""
