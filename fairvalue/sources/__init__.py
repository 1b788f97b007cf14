"""Typed scans of raw tables and the file formats the workload reads and writes."""
