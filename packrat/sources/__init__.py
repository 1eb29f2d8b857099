"""Readers: landing tables, whole-file scans of folder trees, SequenceFile archives."""
