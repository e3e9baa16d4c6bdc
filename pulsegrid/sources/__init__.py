"""Typed scans of the monitored tables and raw log files."""
