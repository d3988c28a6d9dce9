"""Reference SQL (DuckDB dialect) for the split jobs, used to test them."""

_VALID = ("coalesce(regexp_full_match(datasetKey, "
          "'[A-Za-z0-9]{8}-[A-Za-z0-9]{4}-[A-Za-z0-9]{4}-[A-Za-z0-9]{4}-[A-Za-z0-9]{12}'), false)")

# String columns of the occurrence table, in table order.
OCCURRENCE_STRING_COLUMNS = (
    "datasetKey", "publishingOrgKey", "occurrenceID", "catalogNumber", "collectionCode",
    "institutionCode", "basisOfRecord", "countryCode", "stateProvince", "level1Gid", "locality",
    "eventDate", "recordedBy", "scientificNameAuthorship", "scientificName",
    "acceptedScientificName", "taxonRank", "taxonomicStatus", "kingdom", "phylum", "class",
    "order", "family", "subfamily", "genus", "genericName", "subgenus", "species",
    "infragenericEpithet", "specificEpithet", "infraspecificEpithet", "cultivarEpithet",
    "vernacularName", "taxonRemarks", "nomenclaturalCode", "nomenclaturalStatus", "license",
    "rightsHolder")

_QUOTES = " + ".join(f"""coalesce(length("{c}") - length(replace("{c}", '"', '')), 0)"""
                     for c in OCCURRENCE_STRING_COLUMNS)

_INDEX_CTE = f"""
idx AS (
  SELECT gbifID, arg_max(datasetKey, download * 10000000000 + line_no) AS datasetKey,
         count(DISTINCT datasetKey) AS n_keys
  FROM occurrence WHERE {_VALID} GROUP BY gbifID)
"""

SPLIT_OCCURRENCE_BY_DATASET_SQL = f"""
SELECT datasetKey, row_number() OVER (PARTITION BY datasetKey ORDER BY download, line_no) AS seq,
       gbifID, download, line_no
FROM occurrence WHERE {_VALID}
"""

QUARANTINE_INVALID_OCCURRENCES_SQL = f"""
SELECT download, line_no, gbifID, datasetKey, CAST({_QUOTES} AS BIGINT) AS quote_count
FROM occurrence WHERE NOT {_VALID}
"""

BUILD_ID_INDEX_SQL = f"WITH {_INDEX_CTE} SELECT gbifID, datasetKey, n_keys FROM idx"

LIST_DATASET_IDS_SQL = f"""
SELECT datasetKey, count(*) AS n, list(gbifID ORDER BY download, line_no) AS ids
FROM occurrence WHERE {_VALID} GROUP BY datasetKey
"""


def _code_index_sql(code: str) -> str:
    return f"""
WITH firsts AS (
  SELECT {code}, datasetKey, min(download * 10000000000 + line_no) AS first
  FROM occurrence WHERE {_VALID} AND {code} IS NOT NULL AND {code} <> ''
  GROUP BY {code}, datasetKey)
SELECT {code}, count(*) AS n_datasets, list(datasetKey ORDER BY first) AS datasetKeys
FROM firsts GROUP BY {code}
"""


INDEX_COLLECTION_CODES_SQL = _code_index_sql("collectionCode")
INDEX_INSTITUTION_CODES_SQL = _code_index_sql("institutionCode")

SUMMARIZE_SPLIT_SQL = f"""
SELECT count(*) AS n_rows, count(*) FILTER (WHERE {_VALID}) AS n_valid,
       count(*) FILTER (WHERE NOT {_VALID}) AS n_rejected,
       count(DISTINCT datasetKey) FILTER (WHERE {_VALID}) AS n_datasets,
       count(DISTINCT collectionCode) FILTER (WHERE {_VALID} AND collectionCode <> '') AS n_collections,
       count(DISTINCT institutionCode) FILTER (WHERE {_VALID} AND institutionCode <> '') AS n_institutions
FROM occurrence
"""

SPLIT_VERBATIM_BY_DATASET_SQL = f"""
WITH {_INDEX_CTE}
SELECT i.datasetKey, row_number() OVER (PARTITION BY i.datasetKey ORDER BY v.download, v.line_no) AS seq,
       v.gbifID, v.download, v.line_no
FROM verbatim v JOIN idx i USING (gbifID)
"""

SPLIT_MULTIMEDIA_BY_DATASET_SQL = f"""
WITH {_INDEX_CTE}
SELECT i.datasetKey, m.gbifID, m.type, m.identifier, m.publisher
FROM multimedia m JOIN idx i USING (gbifID)
"""

FIND_EXTENSION_ORPHANS_SQL = f"""
WITH {_INDEX_CTE}
SELECT 'verbatim' AS extension, gbifID, count(*) AS n_rows FROM verbatim
WHERE gbifID NOT IN (SELECT gbifID FROM idx) GROUP BY gbifID
UNION ALL
SELECT 'multimedia', gbifID, count(*) FROM multimedia
WHERE gbifID NOT IN (SELECT gbifID FROM idx) GROUP BY gbifID
"""

LIST_DATASETS_WITH_MEDIA_SQL = f"""
WITH {_INDEX_CTE}
SELECT i.datasetKey, count(*) AS n_media FROM multimedia m JOIN idx i USING (gbifID) GROUP BY 1
"""

WRITE_INDEX_FILES_SQL = f"""
WITH {_INDEX_CTE},
ids AS (SELECT datasetKey, list(CAST(gbifID AS VARCHAR) ORDER BY download, line_no) AS ids
        FROM occurrence WHERE {_VALID} GROUP BY datasetKey),
cf AS (SELECT collectionCode AS code, datasetKey, min(download * 10000000000 + line_no) AS first
       FROM occurrence WHERE {_VALID} AND collectionCode <> '' GROUP BY 1, 2),
inf AS (SELECT institutionCode AS code, datasetKey, min(download * 10000000000 + line_no) AS first
        FROM occurrence WHERE {_VALID} AND institutionCode <> '' GROUP BY 1, 2),
lines AS (
  SELECT 'id' AS kind, CAST(gbifID AS VARCHAR) AS key, datasetKey AS value FROM idx
  UNION ALL SELECT 'dataset', datasetKey, array_to_string(ids, ',') FROM ids
  UNION ALL SELECT 'collection', code, array_to_string(list(datasetKey ORDER BY first), '|') FROM cf GROUP BY code
  UNION ALL SELECT 'institution', code, array_to_string(list(datasetKey ORDER BY first), '|') FROM inf GROUP BY code)
SELECT kind, key, key || ':' || value AS line FROM lines
"""

MEDIA_TYPE_SUMMARY_SQL = f"""
WITH {_INDEX_CTE},
shares AS (
  SELECT datasetKey, count(*) FILTER (gbifID IN (SELECT gbifID FROM multimedia)) / count(*) AS share_with_media
  FROM idx GROUP BY datasetKey)
SELECT i.datasetKey, m.type, m.format, count(*) AS n_media, any_value(s.share_with_media) AS share_with_media
FROM multimedia m JOIN idx i USING (gbifID) JOIN shares s ON s.datasetKey = i.datasetKey
GROUP BY i.datasetKey, m.type, m.format
"""

REFRESH_SPLIT_FROM_LATER_DOWNLOAD_SQL = f"""
WITH valid AS (SELECT *, download * 10000000000 + line_no AS place FROM occurrence WHERE {_VALID}),
last AS (
  SELECT gbifID, arg_max(datasetKey, place) AS datasetKey, arg_max(download, place) AS download, arg_max(line_no, place) AS line_no,
         arg_max(datasetKey, place) FILTER (download < 3) AS previous_key, bool_or(download >= 3) AS sent
  FROM valid GROUP BY gbifID)
SELECT gbifID, datasetKey, download, line_no, previous_key,
       CASE WHEN previous_key IS NULL THEN 'added' WHEN NOT sent THEN 'kept'
            WHEN datasetKey <> previous_key THEN 'moved' ELSE 'updated' END AS change
FROM last
"""

CONTESTED_RECORD_IDS_SQL = f"""
WITH valid AS (
  SELECT gbifID, datasetKey, download, line_no FROM occurrence
  WHERE {_VALID}),
claims AS (
  SELECT gbifID, datasetKey, min((download, line_no)) AS f, max((download, line_no)) AS l FROM valid GROUP BY ALL)
SELECT c.gbifID, c.datasetKey, c.f[1] AS first_download, c.f[2] AS first_line_no, c.l[1] AS last_download, c.l[2] AS last_line_no,
       o.title AS publisher, o.email
FROM claims c LEFT JOIN dataset d ON d.key = c.datasetKey LEFT JOIN organization o ON o.key = d.publishingOrganizationKey
WHERE c.gbifID IN (SELECT gbifID FROM claims GROUP BY gbifID HAVING count(*) > 1)
"""
