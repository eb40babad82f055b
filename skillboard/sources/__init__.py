"""Readers and writers: input tables, stored tables, text backups and shared scratch space."""
