"""Declared schemas of the core and extension tables.

Jobs read these tables with the schema declared here instead of trusting
whatever a file's footer says, so a download whose types drifted fails at
the scan rather than producing a differently typed split, and the column
order that headers and exports rely on is fixed.  Order is the table's own.
"""

from __future__ import annotations

# The 32 taxon columns of the occurrence core, in table order; keys are bigint.
TAXON_DDL = (
    "scientificName string, acceptedScientificName string, taxonRank string, taxonomicStatus string, "
    "taxonKey bigint, acceptedTaxonKey bigint, kingdomKey bigint, phylumKey bigint, classKey bigint, "
    "orderKey bigint, familyKey bigint, genusKey bigint, subgenusKey bigint, speciesKey bigint, "
    "kingdom string, phylum string, class string, `order` string, family string, subfamily string, "
    "genus string, genericName string, subgenus string, species string, infragenericEpithet string, "
    "specificEpithet string, infraspecificEpithet string, cultivarEpithet string, vernacularName string, "
    "taxonRemarks string, nomenclaturalCode string, nomenclaturalStatus string")

OCCURRENCE_DDL = (
    "gbifID bigint, download int, line_no bigint, datasetKey string, publishingOrgKey string, "
    "occurrenceID string, catalogNumber string, collectionCode string, institutionCode string, "
    "basisOfRecord string, decimalLongitude double, decimalLatitude double, "
    "coordinateUncertaintyInMeters double, hasCoordinate boolean, hasGeospatialIssues boolean, "
    "repatriated boolean, isInCluster boolean, countryCode string, stateProvince string, "
    "level1Gid string, locality string, eventDate string, year int, recordedBy string, "
    "scientificNameAuthorship string, " + TAXON_DDL + ", "
    "license string, rightsHolder string, lastInterpreted timestamp")

# Verbatim values are text as the publisher sent them; only the ids are typed.
VERBATIM_DDL = (
    "gbifID bigint, download int, line_no bigint, occurrenceID string, decimalLatitude string, "
    "decimalLongitude string, verbatimEventDate string, eventDate string, scientificName string, "
    "recordedBy string, stateProvince string, country string, hasCoordinate string, "
    "occurrenceRemarks string")

MULTIMEDIA_DDL = (
    "gbifID bigint, type string, format string, identifier string, `references` string, title string, "
    "description string, source string, audience string, created string, creator string, "
    "contributor string, publisher string, license string, rightsHolder string")

SCHEMAS = {"occurrence": OCCURRENCE_DDL, "verbatim": VERBATIM_DDL, "multimedia": MULTIMEDIA_DDL}
