"""Readers: typed table snapshots, delimited text, index lines, JSON documents, sidecars."""
