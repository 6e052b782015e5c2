"""Readers and writers: delimited files, stored tables, models and exports."""
