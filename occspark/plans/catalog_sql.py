"""Reference SQL (DuckDB dialect) for the catalog jobs, used to test them."""

_VALID = ("coalesce(regexp_full_match(datasetKey, "
          "'[A-Za-z0-9]{8}-[A-Za-z0-9]{4}-[A-Za-z0-9]{4}-[A-Za-z0-9]{4}-[A-Za-z0-9]{12}'), false)")

_HARVEST = f"harvest AS (SELECT DISTINCT datasetKey FROM occurrence WHERE {_VALID})"

_NUM = "CAST(regexp_extract(uid, '^[A-Za-z]+([0-9]+)$', 1) AS BIGINT)"

_FIRST_INST = """
inst AS (
  SELECT organizationKey, count(*) AS n_installations,
         arg_min(endpoints, key)[1].url AS first_endpoint
  FROM installation GROUP BY organizationKey)
"""

ENRICH_DATASETS_SQL = f"""
WITH {_HARVEST}, {_FIRST_INST}
SELECT d.key AS datasetKey, d.title, d.publishingOrganizationKey, o.title AS org_title,
       coalesce(i.n_installations, 0) AS n_installations, i.first_endpoint
FROM harvest h JOIN dataset d ON d.key = h.datasetKey
LEFT JOIN organization o ON o.key = d.publishingOrganizationKey
LEFT JOIN inst i ON i.organizationKey = d.publishingOrganizationKey
"""

MAP_RESOURCES_SQL = """
SELECT key AS guid, title || ' (Northland)' AS name, description || ' (Northland)' AS pubDescription,
       homepage AS websiteUrl, license AS rights, citation.text AS citation, doi,
       'https://records.example.org/occurrence/search?dataset_key=' || key
         || '&state_province=northland&advanced=1' AS techDescription,
       'https://catalog.example.org/split/' || key || '.zip' AS archive_url,
       'records' AS resourceType, 'identified' AS status, true AS gbifDataset,
       CAST(NULL AS VARCHAR) AS address
FROM dataset
"""

MAP_PROVIDERS_SQL = f"""
WITH {_FIRST_INST}
SELECT o.key AS guid, o.title AS name, o.description AS pubDescription, o.latitude, o.longitude,
       o.phone[1] AS phone, o.email[1] AS email,
       CASE WHEN o.homepage[1] IS NOT NULL AND o.homepage[1] <> '' THEN o.homepage[1]
            ELSE i.first_endpoint END AS websiteUrl
FROM organization o LEFT JOIN inst i ON i.organizationKey = o.key
"""

GUID_MATCH_CARDINALITY_SQL = f"""
SELECT guid, count(*) AS n, arg_min(uid, {_NUM}) AS min_uid,
       CASE WHEN count(*) = 1 THEN 'one' ELSE 'ambiguous' END AS kind
FROM catalog_resource WHERE guid IS NOT NULL GROUP BY guid
"""

FIND_STALE_RESOURCES_SQL = f"""
WITH {_HARVEST}
SELECT uid, guid FROM catalog_resource
WHERE gbifDataset AND guid IS NOT NULL AND guid NOT IN (SELECT datasetKey FROM harvest)
"""


def _provider_plan(keys_cte: str) -> str:
    # keys_cte names a relation with one column, guid
    return f"""
pmatch AS (SELECT guid, arg_min(uid, {_NUM}) AS uid FROM catalog_provider WHERE guid IS NOT NULL GROUP BY guid),
ptop AS (SELECT coalesce(max({_NUM}), 0) AS top FROM catalog_provider),
pplan AS (
  SELECT k.guid, CASE WHEN m.uid IS NULL THEN 'create' ELSE 'update' END AS action,
         coalesce(m.uid, 'dp' || CAST((SELECT top FROM ptop)
             + row_number() OVER (PARTITION BY m.uid IS NULL ORDER BY k.guid) AS VARCHAR)) AS uid
  FROM (SELECT DISTINCT guid FROM {keys_cte}) k LEFT JOIN pmatch m USING (guid))
"""


def _resource_plan(keys_cte: str) -> str:
    return f"""
rcard AS (SELECT guid, count(*) AS n, arg_min(uid, {_NUM}) AS uid FROM catalog_resource
          WHERE guid IS NOT NULL GROUP BY guid),
rtop AS (SELECT coalesce(max({_NUM}), 0) AS top FROM catalog_resource),
rplan AS (
  SELECT k.guid,
         CASE WHEN c.n IS NULL THEN 'create' WHEN c.n = 1 THEN 'update' ELSE 'conflict' END AS action,
         CASE WHEN c.n IS NULL THEN 'dr' || CAST((SELECT top FROM rtop)
                   + row_number() OVER (PARTITION BY c.n IS NULL ORDER BY k.guid) AS VARCHAR)
              WHEN c.n = 1 THEN c.uid END AS uid
  FROM (SELECT DISTINCT guid FROM {keys_cte}) k LEFT JOIN rcard c USING (guid))
"""


UPSERT_PROVIDERS_SQL = f"""
WITH okeys AS (SELECT key AS guid FROM organization), {_provider_plan('okeys')}
SELECT guid, action, uid FROM pplan
"""

UPSERT_RESOURCES_SQL = f"""
WITH okeys AS (SELECT key AS guid FROM organization), {_provider_plan('okeys')},
dkeys AS (SELECT key AS guid FROM dataset), {_resource_plan('dkeys')}
SELECT r.guid, r.action, r.uid, p.uid AS provider_uid
FROM rplan r JOIN dataset d ON d.key = r.guid LEFT JOIN pplan p ON p.guid = d.publishingOrganizationKey
"""


def _sync_sql(datasets_where: str) -> str:
    return f"""
WITH {_HARVEST},
ds AS (SELECT * FROM dataset WHERE {datasets_where}),
okeys AS (SELECT DISTINCT publishingOrganizationKey AS guid FROM ds
          WHERE publishingOrganizationKey IN (SELECT key FROM organization)),
{_provider_plan('okeys')},
dkeys AS (SELECT key AS guid FROM ds), {_resource_plan('dkeys')}
SELECT 'provider' AS entity, guid, action, uid, CAST(NULL AS VARCHAR) AS provider_uid FROM pplan
UNION ALL
SELECT 'resource', r.guid, r.action, r.uid, p.uid
FROM rplan r JOIN ds d ON d.key = r.guid LEFT JOIN pplan p ON p.guid = d.publishingOrganizationKey
"""


SYNC_CATALOG_SQL = _sync_sql("key IN (SELECT datasetKey FROM harvest)")
SYNC_SINGLE_DATASET_SQL = _sync_sql("key = lower('5F0A0C3E-93B1-4E0A-9C11-7D2B3E4F5A61')")

DELETE_RESOURCES_BY_DATASET_SQL = f"""
WITH {_HARVEST},
first AS (SELECT guid, arg_min(uid, {_NUM}) AS uid FROM catalog_resource WHERE guid IS NOT NULL GROUP BY guid)
SELECT h.datasetKey, CASE WHEN f.uid IS NULL THEN 'not_found' ELSE 'delete' END AS action, f.uid
FROM harvest h LEFT JOIN first f ON f.guid = h.datasetKey
"""

_LATEST = """
latest AS (
  SELECT datasetKey, max(attempt) AS last_attempt, arg_max(status, (attempt, logged_at)) AS last_status
  FROM (SELECT DISTINCT * FROM sync_ledger WHERE stage = '{stage}') GROUP BY datasetKey)
"""

PENDING_DATASETS_RETRY_SQL = ("WITH " + _LATEST.format(stage="attribution")
                              + " SELECT datasetKey, last_attempt FROM latest WHERE last_status = 'failed'")

PENDING_DATASETS_RESUME_SQL = ("WITH " + _LATEST.format(stage="catalog_sync") + """
SELECT d.key AS datasetKey, l.last_status FROM dataset d LEFT JOIN latest l ON l.datasetKey = d.key
WHERE l.last_status IS NULL OR l.last_status <> 'ok'
""")

BUILD_CATALOG_REQUESTS_SQL = """
WITH harvest AS (
  SELECT DISTINCT datasetKey FROM occurrence
  WHERE regexp_full_match(datasetKey, '[A-Za-z0-9]{8}-[A-Za-z0-9]{4}-[A-Za-z0-9]{4}-[A-Za-z0-9]{4}-[A-Za-z0-9]{12}')),
matches AS (SELECT guid, count(*) AS n, min(uid) AS uid FROM catalog_resource WHERE guid IS NOT NULL GROUP BY guid)
SELECT d.key AS guid, CASE WHEN m.n = 1 THEN 'PUT' ELSE 'POST' END AS method,
       '/ws/dataResource' || coalesce('/' || m.uid, '') AS path,
       d.title || ' (Northland)' AS name, d.description || ' (Northland)' AS pubDescription, d.homepage AS websiteUrl,
       d.license AS rights, d.citation.text AS citation, CAST(NULL AS VARCHAR) AS address, CAST(NULL AS VARCHAR) AS networkMembership,
       CAST([] AS VARCHAR[]) AS hubMembership, CAST([] AS VARCHAR[]) AS taxonomyCoverageHints, CAST([] AS VARCHAR[]) AS attributions,
       'records' AS resourceType, 'identified' AS status, true AS gbifDataset,
       ['point occurrence data', 'gbif import'] AS contentTypes,
       {'protocol': 'DwCA', 'url': 'https://catalog.example.org/split/' || d.key || '.zip', 'termsForUniqueKey': ['gbifID']} AS connectionParameters
FROM dataset d JOIN harvest h ON h.datasetKey = d.key LEFT JOIN matches m ON m.guid = d.key
WHERE coalesce(m.n, 0) <= 1
"""
