"""Readers and writers: typed trait tables, delimited text and results."""
