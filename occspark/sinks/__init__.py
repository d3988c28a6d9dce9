"""Writers: stage tables, delimited exports, per-dataset split files and archives."""
