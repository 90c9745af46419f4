"""Readers and writers: raw tables, month-partitioned stores, CSV reports."""
