"""Readers and writers: stored tables, raw CSV export lines, versioned output tables."""
