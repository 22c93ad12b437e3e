"""Readers and writers: stored tables, the flight topic, raw ZIP archives and
the text formats results are exchanged in."""
