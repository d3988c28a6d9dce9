"""Reference SQL (DuckDB dialect) for the archive jobs, used to test them."""

_VALID = ("coalesce(regexp_full_match(datasetKey, "
          "'[A-Za-z0-9]{8}-[A-Za-z0-9]{4}-[A-Za-z0-9]{4}-[A-Za-z0-9]{4}-[A-Za-z0-9]{12}'), false)")
_HARVEST = f"harvest AS (SELECT DISTINCT datasetKey FROM occurrence WHERE {_VALID})"
_INDEX = f"""idx AS (SELECT gbifID, arg_max(datasetKey, download * 10000000000 + line_no) AS datasetKey
                FROM occurrence WHERE {_VALID} GROUP BY gbifID)"""

WRITE_ATTRIBUTION_FILES_SQL = f"""
WITH {_HARVEST}
SELECT d.key AS datasetKey,
       'When using this dataset please use the following citation and pay attention to the rights '
       || 'documented in the rights.txt:' || chr(10) || coalesce(d.citation.text, '') || chr(10) AS citations,
       coalesce(d.title, '') || chr(10) || coalesce(d.license, '') || chr(10) AS rights
FROM harvest h JOIN dataset d ON d.key = h.datasetKey
"""

ADD_MULTIMEDIA_PLACEHOLDERS_SQL = f"""
WITH {_HARVEST}, {_INDEX},
routed AS (SELECT i.datasetKey, count(*) AS n FROM multimedia m JOIN idx i USING (gbifID) GROUP BY 1)
SELECT h.datasetKey, CASE WHEN r.n > 0 THEN 'routed' ELSE 'placeholder' END AS state,
       coalesce(r.n, 0) AS n_media
FROM harvest h LEFT JOIN routed r USING (datasetKey)
"""

ATTACH_SIDECARS_SQL = f"""
WITH {_HARVEST},
wanted AS (
  SELECT datasetKey, unnest(['meta.xml', 'metadata.xml', 'dataset/' || datasetKey || '.xml']) AS path
  FROM harvest),
cand AS (
  SELECT w.datasetKey, w.path, s.download, octet_length(s.content) AS n_bytes
  FROM wanted w JOIN sidecar s ON s.path = w.path
   AND (w.path IN ('meta.xml', 'metadata.xml') OR s.datasetKey = w.datasetKey)),
best AS (SELECT datasetKey, path, min(download) AS download FROM cand GROUP BY 1, 2)
SELECT w.datasetKey, w.path, b.download, c.n_bytes,
       CASE WHEN b.download IS NULL THEN 'missing' ELSE 'found' END AS status
FROM wanted w LEFT JOIN best b USING (datasetKey, path)
LEFT JOIN (SELECT DISTINCT datasetKey, path, download, n_bytes FROM cand) c
  ON c.datasetKey = w.datasetKey AND c.path = w.path AND c.download = b.download
"""

MERGE_SIDECARS_SQL = """
SELECT path, min(download) AS download, arg_min(octet_length(content), download) AS n_bytes,
       count(DISTINCT content) AS n_versions
FROM sidecar GROUP BY path
"""

MERGE_DOWNLOAD_PROVENANCE_SQL = f"""
WITH pairs AS (SELECT DISTINCT datasetKey, download FROM occurrence WHERE {_VALID})
SELECT p.datasetKey, list(p.download ORDER BY p.download) AS downloads,
       list(d.doi ORDER BY p.download) AS dois, list(d.citation ORDER BY p.download) AS citations
FROM pairs p LEFT JOIN download d USING (download) GROUP BY p.datasetKey
"""


def _manifest_sql(prefix: str) -> str:
    name = "m" if not prefix else f"h.datasetKey || '/' || m"
    return f"""
WITH {_HARVEST}, {_INDEX},
occ AS (SELECT datasetKey, count(*) AS n FROM occurrence WHERE {_VALID} GROUP BY 1),
ver AS (SELECT i.datasetKey, count(*) AS n FROM verbatim v JOIN idx i USING (gbifID) GROUP BY 1),
med AS (SELECT i.datasetKey, count(*) AS n FROM multimedia v JOIN idx i USING (gbifID) GROUP BY 1),
docs AS (SELECT DISTINCT datasetKey FROM sidecar WHERE datasetKey IS NOT NULL
         AND path = 'dataset/' || datasetKey || '.xml'),
shared AS (SELECT DISTINCT path FROM sidecar WHERE path IN ('meta.xml', 'metadata.xml')),
rows AS (
  SELECT h.datasetKey, 'occurrence.txt' AS m, o.n FROM harvest h JOIN occ o USING (datasetKey)
  UNION ALL SELECT h.datasetKey, 'verbatim.txt', v.n FROM harvest h JOIN ver v USING (datasetKey)
  UNION ALL SELECT h.datasetKey, 'multimedia.txt', coalesce(md.n, 0) FROM harvest h LEFT JOIN med md USING (datasetKey)
  UNION ALL SELECT h.datasetKey, 'citations.txt', 2 FROM harvest h JOIN dataset d ON d.key = h.datasetKey
  UNION ALL SELECT h.datasetKey, 'rights.txt', 2 FROM harvest h JOIN dataset d ON d.key = h.datasetKey
  UNION ALL SELECT h.datasetKey, s.path, NULL FROM harvest h, shared s
  UNION ALL SELECT h.datasetKey, 'dataset/' || h.datasetKey || '.xml', NULL FROM harvest h JOIN docs USING (datasetKey))
SELECT h.datasetKey, {name} AS member, CAST(n AS BIGINT) AS n_rows FROM rows h
"""


PACKAGE_DATASET_ZIPS_SQL = _manifest_sql("")
PACKAGE_DATASET_TARBALLS_SQL = _manifest_sql("key")
