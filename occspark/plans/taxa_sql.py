"""Reference SQL (DuckDB dialect) for the taxon jobs, used to test them."""

_VALID = ("coalesce(regexp_full_match(datasetKey, "
          "'[A-Za-z0-9]{8}-[A-Za-z0-9]{4}-[A-Za-z0-9]{4}-[A-Za-z0-9]{4}-[A-Za-z0-9]{12}'), false)")

_PERIODS = """
periods AS (
  SELECT download, line_no, gbifID, scientificName, eventDate,
         CASE WHEN eventDate < '1980' THEN 'before' WHEN eventDate > '1980' THEN 'after' END AS period
  FROM occurrence WHERE kingdom = 'Animalia' AND (eventDate < '1980' OR eventDate > '1980'))
"""

SPLIT_BY_PERIOD_SQL = f"WITH {_PERIODS} SELECT * FROM periods"

TAXA_ONLY_IN_PERIOD_SQL = f"""
WITH {_PERIODS},
per AS (SELECT scientificName, count(*) FILTER (WHERE period = 'before') AS b,
               count(*) FILTER (WHERE period = 'after') AS a
        FROM periods WHERE scientificName IS NOT NULL GROUP BY 1)
SELECT scientificName, CASE WHEN a = 0 THEN 'only_before' ELSE 'only_after' END AS side
FROM per WHERE a = 0 OR b = 0
"""

TAXON_TURNOVER_COUNTS_SQL = f"""
WITH {_PERIODS},
per AS (SELECT scientificName, count(*) FILTER (WHERE period = 'before') AS b,
               count(*) FILTER (WHERE period = 'after') AS a
        FROM periods WHERE scientificName IS NOT NULL GROUP BY 1)
SELECT (SELECT count(*) FROM periods WHERE period = 'before') AS n_before,
       (SELECT count(*) FROM periods WHERE period = 'after') AS n_after,
       (SELECT count(*) FROM per WHERE a = 0) AS n_lost,
       (SELECT count(*) FROM per WHERE b = 0) AS n_gained
"""

DATASET_TAXON_CHECKLIST_SQL = f"""
SELECT datasetKey, taxonKey, count(*) AS n_records,
       min(eventDate) FILTER (WHERE eventDate <> '') AS first_event,
       max(eventDate) FILTER (WHERE eventDate <> '') AS last_event
FROM occurrence WHERE {_VALID} AND taxonKey IS NOT NULL GROUP BY 1, 2
"""

# Canonical names by rank: the rank's prefix pattern, then nothing or one space and the author.
_UNI = "[A-Z][A-Za-z0-9]*"
_SP = f"{_UNI} [a-z]+"
_RANK_PATTERNS = {
    "GENUS": _UNI, "FAMILY": _UNI, "SPECIES": _SP,
    "SUBSPECIES": f"{_SP} subsp[.] [a-z]+", "VARIETY": f"{_SP} var[.] [a-z]+", "FORM": f"{_SP} f[.] [a-z]+",
}
_FITS = " ".join(
    f"WHEN taxonRank = '{r}' AND regexp_full_match(scientificName, '({p})( (.+))?', 's') "
    f"THEN [regexp_extract(scientificName, '^({p})( (.+))?$', 1, 's'), "
    f"regexp_extract(scientificName, '^({p})( (.+))?$', 3, 's')]"
    for r, p in _RANK_PATTERNS.items())

CANONICALIZE_SCIENTIFIC_NAMES_SQL = f"""
WITH parsed AS (
  SELECT download, line_no, scientificName AS original, scientificNameAuthorship AS existing,
         CASE {_FITS} END AS parts
  FROM occurrence)
SELECT download, line_no,
       CASE WHEN parts IS NULL THEN original ELSE parts[1] END AS scientificName,
       coalesce(nullif(existing, ''), CASE WHEN parts IS NOT NULL AND parts[2] <> '' THEN parts[2] END)
         AS scientificNameAuthorship
FROM parsed
"""


def _quote(col: str) -> str:
    v = f'CAST("{col}" AS VARCHAR)'
    return (f"CASE WHEN {v} IS NULL THEN '' "
            f"WHEN {v} = '' OR regexp_full_match({v}, '-?[0-9]+([.][0-9]+)?') THEN {v} "
            f"WHEN starts_with({v}, '\"') OR ends_with({v}, '\"') THEN {v} "
            f"ELSE '\"' || replace({v}, '\"', '\"\"') || '\"' END")


EXPORT_QUOTE_NONNUMERIC_SQL = f"""
SELECT download, line_no,
       {_quote('gbifID')} || chr(9) || {_quote('scientificName')} || chr(9) ||
       {_quote('scientificNameAuthorship')} || chr(9) || {_quote('eventDate')} AS line
FROM occurrence
"""

BOOLEANS_TO_TEXT_SQL = """
SELECT download, line_no, hasCoordinate, CAST(isInCluster AS VARCHAR) AS isInCluster,
       CAST(repatriated AS VARCHAR) AS repatriated
FROM occurrence
"""

PREVIEW_ROWS_SQL = "SELECT * FROM occurrence ORDER BY download, line_no LIMIT 100"

EXPORT_DISTINCT_TAXA_SQL = """
SELECT taxonKey, scientificName, acceptedScientificName, taxonRank, taxonomicStatus, acceptedTaxonKey,
       kingdomKey, phylumKey, classKey, orderKey, familyKey, genusKey, subgenusKey, speciesKey, kingdom,
       phylum, class, "order", family, subfamily, genus, genericName, subgenus, species,
       infragenericEpithet, specificEpithet, infraspecificEpithet, cultivarEpithet, vernacularName,
       taxonRemarks, nomenclaturalCode, nomenclaturalStatus
FROM (SELECT *, row_number() OVER (PARTITION BY taxonKey ORDER BY download, line_no) AS rn FROM occurrence)
WHERE rn = 1
"""
