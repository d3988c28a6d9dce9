"""Reference SQL (DuckDB dialect) for the regional jobs, used to test them.

Each constant states a job's result directly over the tables registered as
views under their own names.  The point-in-polygon test is written out as a
sum of ray crossings over every edge, with the same edge tolerance as the
Spark expression.
"""

# Boundary edges and, per (row, boundary), whether the point is strictly inside.
_INSIDE_CTES = """
rings AS (SELECT boundary_id, unnest(rings) AS ring FROM boundary),
edges AS (
  SELECT boundary_id, ring[i].x AS x1, ring[i].y AS y1, ring[i + 1].x AS x2, ring[i + 1].y AS y2
  FROM (SELECT boundary_id, ring, unnest(range(1, len(ring))) AS i FROM rings)),
pts AS (
  SELECT download, line_no, decimalLongitude AS px, decimalLatitude AS py
  FROM occurrence WHERE decimalLongitude IS NOT NULL AND decimalLatitude IS NOT NULL),
hits AS (
  SELECT p.download, p.line_no, e.boundary_id
  FROM pts p, edges e
  GROUP BY p.download, p.line_no, e.boundary_id
  HAVING sum(CASE WHEN (e.y1 > p.py) <> (e.y2 > p.py) THEN
                CASE WHEN p.px < e.x1 + (p.py - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1) THEN 1 ELSE 0 END
             ELSE 0 END) % 2 = 1
     AND NOT bool_or(p.px BETWEEN least(e.x1, e.x2) - 1e-9 AND greatest(e.x1, e.x2) + 1e-9
                 AND p.py BETWEEN least(e.y1, e.y2) - 1e-9 AND greatest(e.y1, e.y2) + 1e-9
                 AND abs((e.x2 - e.x1) * (p.py - e.y1) - (e.y2 - e.y1) * (p.px - e.x1))
                     <= 1e-9 * (abs(e.x2 - e.x1) + abs(e.y2 - e.y1)))),
inside AS (SELECT DISTINCT download, line_no FROM hits)
"""

_VALID = ("regexp_full_match(datasetKey, "
          "'[A-Za-z0-9]{8}-[A-Za-z0-9]{4}-[A-Za-z0-9]{4}-[A-Za-z0-9]{4}-[A-Za-z0-9]{12}')")

_SPELLINGS = "('Northland', 'NORTHLAND', 'northland', 'Northland (State)')"

# Filtered core: located rows inside some boundary row, plus unlocated rows of the region.
_FILTERED_CTE = f"""
filtered AS (
  SELECT o.*, 'boundary' AS via FROM occurrence o JOIN inside i USING (download, line_no)
  WHERE o.hasCoordinate AND NOT o.hasGeospatialIssues
  UNION ALL
  SELECT o.*, 'unlocated' AS via FROM occurrence o
  WHERE NOT o.hasCoordinate AND o.stateProvince IN {_SPELLINGS})
"""

REGION_DATASET_SUMMARY_SQL = f"""
WITH {_INSIDE_CTES},
region AS (
  SELECT o.datasetKey, o.gbifID, o.taxonKey FROM occurrence o JOIN inside i USING (download, line_no)
  WHERE coalesce({_VALID}, false)),
ids AS (SELECT DISTINCT datasetKey, gbifID FROM region),
media AS (SELECT ids.datasetKey, count(*) AS n_media FROM ids JOIN multimedia m USING (gbifID) GROUP BY 1)
SELECT r.datasetKey, count(*) AS n_records, count(DISTINCT r.taxonKey) AS n_taxa,
       coalesce(any_value(m.n_media), 0) AS n_media
FROM region r LEFT JOIN media m USING (datasetKey)
GROUP BY r.datasetKey
"""

CLIP_TO_BOUNDARY_SQL = f"""
WITH {_INSIDE_CTES}
SELECT h.download, h.line_no, h.boundary_id, o.gbifID
FROM hits h JOIN occurrence o USING (download, line_no)
"""

FLAG_WITHIN_REGION_SQL = f"""
WITH {_INSIDE_CTES}
SELECT o.download, o.line_no, o.gbifID, (i.download IS NOT NULL) AS inside
FROM occurrence o LEFT JOIN inside i USING (download, line_no)
"""

CLIP_DOWNLOAD_TO_REGION_SQL = f"""
WITH {_INSIDE_CTES}, {_FILTERED_CTE}
SELECT download, line_no, gbifID, via,
       CAST(isInCluster AS VARCHAR) AS isInCluster, CAST(repatriated AS VARCHAR) AS repatriated
FROM filtered
"""

RESTRICT_VERBATIM_TO_REGION_SQL = f"""
WITH {_INSIDE_CTES}, {_FILTERED_CTE}
SELECT v.download, v.line_no, v.gbifID FROM verbatim v
WHERE v.gbifID IN (SELECT gbifID FROM filtered)
"""

RECONCILE_STAGE_COUNTS_SQL = f"""
WITH {_INSIDE_CTES}, {_FILTERED_CTE}
SELECT 'clipped' AS stage, count(*) FILTER (WHERE via = 'boundary') AS n FROM filtered
UNION ALL SELECT 'unlocated', count(*) FILTER (WHERE via = 'unlocated') FROM filtered
UNION ALL SELECT 'filtered', count(*) FROM filtered
UNION ALL SELECT 'verbatim_filtered', count(*) FROM verbatim WHERE gbifID IN (SELECT gbifID FROM filtered)
UNION ALL SELECT 'no_longitude', count(*) FILTER (WHERE decimalLongitude IS NULL) FROM filtered
UNION ALL SELECT 'no_kingdom', count(*) FILTER (WHERE kingdom IS NULL OR kingdom = '') FROM filtered
UNION ALL SELECT 'before_2000', count(*) FILTER (WHERE kingdom = 'Animalia' AND eventDate < '2000') FROM filtered
UNION ALL SELECT 'after_2000', count(*) FILTER (WHERE kingdom = 'Animalia' AND eventDate > '2000') FROM filtered
"""

COMPARE_TAXA_BEFORE_AFTER_YEAR_SQL = f"""
WITH {_INSIDE_CTES}, {_FILTERED_CTE},
per AS (
  SELECT scientificName,
         count(*) FILTER (WHERE eventDate < '2000') AS n_before,
         count(*) FILTER (WHERE eventDate > '2000') AS n_after
  FROM filtered
  WHERE kingdom = 'Animalia' AND scientificName IS NOT NULL
    AND (eventDate < '2000' OR eventDate > '2000')
  GROUP BY scientificName)
SELECT scientificName, n_before, n_after,
       CASE WHEN n_after = 0 THEN 'lost' WHEN n_before = 0 THEN 'gained' ELSE 'kept' END AS status
FROM per
"""

SELECT_LOCATED_SQL = """
SELECT download, line_no, gbifID FROM occurrence
WHERE hasCoordinate AND NOT hasGeospatialIssues AND decimalLongitude IS NOT NULL
  AND decimalLatitude IS NOT NULL AND decimalLongitude BETWEEN -73.70 AND -71.30
  AND decimalLatitude BETWEEN 42.60 AND 45.10
"""

SELECT_ADMIN_AREA_SQL = "SELECT download, line_no, gbifID FROM occurrence WHERE level1Gid = 'XN.46_1'"

SELECT_UNLOCATED_SQL = """
SELECT download, line_no, gbifID, stateProvince FROM occurrence
WHERE NOT hasCoordinate AND stateProvince IN ('Northland', 'NORTHLAND', 'northland', 'Northland (State)')
"""

SELECT_MISSING_LONGITUDE_SQL = "SELECT download, line_no, gbifID FROM occurrence WHERE decimalLongitude IS NULL"

SELECT_MISSING_KINGDOM_SQL = """
SELECT download, line_no, gbifID FROM occurrence WHERE kingdom IS NULL OR kingdom = ''
"""

COMPARE_REGION_SELECTIONS_SQL = f"""
WITH {_INSIDE_CTES},
marked AS (
  SELECT o.datasetKey, i.download IS NOT NULL AS inside, coalesce(o.level1Gid = 'XN.46_1', false) AS tagged
  FROM occurrence o LEFT JOIN inside i USING (download, line_no)
  WHERE o.hasCoordinate AND NOT o.hasGeospatialIssues AND o.decimalLongitude IS NOT NULL AND o.decimalLatitude IS NOT NULL)
SELECT datasetKey, count(*) FILTER (inside AND tagged) AS n_both, count(*) FILTER (inside AND NOT tagged) AS n_missed,
       count(*) FILTER (tagged AND NOT inside) AS n_extra
FROM marked WHERE inside OR tagged GROUP BY datasetKey
"""

VERBATIM_BOOLEAN_COLUMNS_SQL = """
SELECT column_name FROM (DESCRIBE verbatim_loaded) WHERE column_type = 'BOOLEAN' AND NOT starts_with(column_name, 'has')
"""

# The columns of the filtered stage table, with its booleans as text.
EXPORT_FILTERED_OCCURRENCE_SQL = f"""
WITH {_INSIDE_CTES}, {_FILTERED_CTE}
SELECT * EXCLUDE (via) REPLACE (CAST(isInCluster AS VARCHAR) AS isInCluster, CAST(repatriated AS VARCHAR) AS repatriated)
FROM filtered
"""

EXPORT_FILTERED_VERBATIM_SQL = f"""
WITH {_INSIDE_CTES}, {_FILTERED_CTE}
SELECT * FROM verbatim WHERE gbifID IN (SELECT gbifID FROM filtered)
"""

REGIONAL_PIPELINE_SQL = f"""
WITH {_INSIDE_CTES}, {_FILTERED_CTE},
clipped_verbatim AS (SELECT gbifID FROM verbatim WHERE gbifID IN (SELECT gbifID FROM filtered)),
split AS (SELECT gbifID, datasetKey FROM filtered WHERE coalesce({_VALID}, false)),
n AS (SELECT
  (SELECT count(*) FROM occurrence) AS core, (SELECT count(*) FROM filtered) AS clipped,
  (SELECT count(*) FROM verbatim) AS verbatim, (SELECT count(*) FROM clipped_verbatim) AS clipped_verbatim,
  (SELECT count(*) FROM split) AS split, (SELECT count(*) FROM multimedia) AS media,
  (SELECT count(*) FROM clipped_verbatim WHERE gbifID IN (SELECT gbifID FROM split)) AS split_verbatim,
  (SELECT count(*) FROM multimedia WHERE gbifID IN (SELECT gbifID FROM split)) AS split_media,
  (SELECT count(DISTINCT datasetKey) FROM split) AS keys,
  (SELECT count(*) FROM dataset d WHERE key IN (SELECT datasetKey FROM split)
     AND (SELECT count(*) FROM catalog_resource r WHERE r.guid = d.key) <= 1) AS synced)
SELECT unnest([
  {{'stage': 'clip_occurrence', 'n_in': core, 'n_out': clipped}},
  {{'stage': 'clip_verbatim', 'n_in': verbatim, 'n_out': clipped_verbatim}},
  {{'stage': 'split_occurrence', 'n_in': clipped, 'n_out': split}},
  {{'stage': 'split_verbatim', 'n_in': clipped_verbatim, 'n_out': split_verbatim}},
  {{'stage': 'split_multimedia', 'n_in': media, 'n_out': split_media}},
  {{'stage': 'package', 'n_in': split + split_verbatim + split_media, 'n_out': split + split_verbatim + split_media}},
  {{'stage': 'sync', 'n_in': keys, 'n_out': synced}}], recursive := true)
FROM n
"""
