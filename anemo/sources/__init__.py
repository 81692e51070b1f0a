"""Readers and writers: the JSON archive, hub envelopes, CSV, JDBC."""
