"""Readers and writers: typed batch tables, landing CSV lines, stored tables."""
