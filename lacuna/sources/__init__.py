"""Readers and writers: the wide indicator file, catalogs, survey JSON and the runtime summary."""
