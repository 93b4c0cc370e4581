"""Readers and writers: typed tables, raw CSV lines, stage tables, reports and models."""
