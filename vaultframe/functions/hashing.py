"""Hash keys and change fingerprints.

Every hash is the lower-case hex SHA-256 of UTF-8 text. Several parts are
joined with ``|``; a NULL part contributes the empty string. Values are
rendered as Spark renders their declared type: integers in plain decimal,
``decimal(12,2)`` with two places (``-5.00``), dates as ``yyyy-MM-dd`` and
booleans as ``true``/``false``. There is no trimming, case folding or Unicode
normalisation, so ``'LOGISTICS '`` and ``'LOGISTICS'`` hash differently.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = "|"


def _as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def hash_text(*parts: Column | str) -> Column:
    """The text that is hashed: typed values as strings, NULL as '', joined by '|'."""
    slots = [F.coalesce(_as_column(p).cast("string"), F.lit("")) for p in parts]
    return F.concat_ws(SEPARATOR, *slots)


def hash_of(*parts: Column | str) -> Column:
    """SHA-256 hex digest of :func:`hash_text` of the parts."""
    return F.sha2(hash_text(*parts), 256)


def hash_sql(*parts: str) -> str:
    """:func:`hash_of` as a SQL expression, for views that are kept as text."""
    slots = ", ".join(f"coalesce(cast({part} as string), '')" for part in parts)
    return f"sha2(concat_ws('{SEPARATOR}', {slots}), 256)"


def hash_key(business_key: Column | str) -> Column:
    """Hub hash key of a single business key."""
    return hash_of(business_key)


def link_key(*business_keys: Column | str) -> Column:
    """Link hash key of several ordered business keys."""
    return hash_of(*business_keys)


def hashdiff(payload: list[Column | str], record_source: Column | str) -> Column:
    """Change fingerprint: the ordered payload, then the record source."""
    return hash_of(*payload, record_source)


def surrogate_key(hub_key: Column | str, valid_from: Column | str | None = None) -> Column:
    """Mart surrogate key: the hex hub key hashed again, with the version date for type 2."""
    if valid_from is None:
        return hash_of(hub_key)
    return hash_of(hub_key, valid_from)


def packed(key: Column | str) -> Column:
    """A hash as its 32 bytes, for shuffles: half the size of its hex text, in the same sort order."""
    return F.unhex(_as_column(key))


def unpacked(key: Column | str) -> Column:
    """The hex text of a packed hash."""
    return F.lower(F.hex(_as_column(key)))


def record_source(system: Column | str, entity: str) -> Column:
    """Provenance text ``<system>:<entity>``, for example ``ERP:CUSTOMER``."""
    return F.concat(_as_column(system), F.lit(":" + entity))
