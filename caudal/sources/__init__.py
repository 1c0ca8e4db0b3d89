"""Readers and writers: the catalog, downloaded files, the raw layer and sinks."""
