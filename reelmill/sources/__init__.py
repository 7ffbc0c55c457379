"""Readers, writers and the storage layer for restartable jobs."""
