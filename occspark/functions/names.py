"""Scientific-name canonicalisation as column expressions.

The canonical name is the part of ``scientificName`` that its ``taxonRank``
allows: a uninomial (a capital ASCII letter, then ASCII letters or digits) for
GENUS and FAMILY; uninomial and a lower-case epithet for SPECIES; and for
SUBSPECIES, VARIETY and FORM a second epithet after the rank marker.  What
follows the canonical name after one space is the author.  A name that does
not fit its rank, a name of another rank and a null name pass unchanged with
no author.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNINOMIAL = "[A-Z][A-Za-z0-9]*"
EPITHET = "[a-z]+"

# Rank markers written between the species epithet and the infraspecific epithet.
RANK_MARKERS = {"SUBSPECIES": "subsp.", "VARIETY": "var.", "FORM": "f."}


def _prefix_for_rank() -> dict[str, str]:
    species = f"{UNINOMIAL} {EPITHET}"
    prefixes = {"GENUS": UNINOMIAL, "FAMILY": UNINOMIAL, "SPECIES": species}
    for rank, marker in RANK_MARKERS.items():
        prefixes[rank] = f"{species} {marker.replace('.', '[.]')} {EPITHET}"
    return prefixes


def _pattern(prefix: str) -> str:
    # group 1: canonical name; group 2: author text after one space (may be absent)
    return rf"(?s)\A({prefix})(?: (.+))?\z"


def canonical_parts(name: Column, rank: Column) -> tuple[Column, Column]:
    """(canonical name, parsed author or null) for every row."""
    canonical = name
    author = F.lit(None).cast("string")
    for rank_name, prefix in _prefix_for_rank().items():
        pattern = _pattern(prefix)
        fits = (rank == rank_name) & F.coalesce(name.rlike(pattern), F.lit(False))
        canonical = F.when(fits, F.regexp_extract(name, pattern, 1)).otherwise(canonical)
        rest = F.regexp_extract(name, pattern, 2)
        author = F.when(fits, F.when(rest != "", rest)).otherwise(author)
    return canonical, author
