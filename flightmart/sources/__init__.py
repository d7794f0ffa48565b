"""Readers and writers: landed tables, raw export lines, manifests, load files, JDBC and published tables."""
