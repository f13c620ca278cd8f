"""Readers, writers and parsers for files, landed lines, catalogs and JDBC tables."""
