"""Readers and writers: declared-schema tables, snapshots, CSV history, landing, JDBC."""
