"""Reference SQL (DuckDB dialect) for the delimited round trip: the source rows themselves."""

EXPORT_DELIMITED_SQL = """
SELECT download, line_no, gbifID, decimalLatitude, decimalLongitude, occurrenceRemarks FROM verbatim
"""
