"""Column-level functions: hashing and lenient parsing."""

from vaultframe.functions.hashing import (
    hash_key,
    hash_of,
    hash_text,
    hashdiff,
    link_key,
    record_source,
    surrogate_key,
)
from vaultframe.functions.parsing import parse_whole_number

__all__ = [
    "hash_key",
    "hash_of",
    "hash_text",
    "hashdiff",
    "link_key",
    "parse_whole_number",
    "record_source",
    "surrogate_key",
]
