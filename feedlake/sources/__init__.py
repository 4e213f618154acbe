"""Readers and writers for the raw log, the archive, stored tables and scratch space."""
