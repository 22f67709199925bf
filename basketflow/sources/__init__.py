"""Readers and writers: tables, export files, message topics and sinks."""
