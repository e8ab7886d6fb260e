"""Readers and writers: tables, text files, lookup lists, archives and sinks."""
