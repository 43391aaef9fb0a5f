"""Readers and writers: data-set tables, bronze scans, file sinks, broker I/O."""
