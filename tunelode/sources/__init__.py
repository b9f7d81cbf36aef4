"""Readers and writers: declared tables, delimited files, directories and restartable outputs."""
