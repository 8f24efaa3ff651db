"""Reading the star tables and storing result tables."""

from storepulse.sources.star import STAR_SCHEMAS, Star, SchemaMismatch, read_star, read_table
from storepulse.sources.tables import (
    committed_versions,
    materialize,
    output_root,
    read_latest,
    write_version,
)

__all__ = [
    "STAR_SCHEMAS",
    "SchemaMismatch",
    "Star",
    "committed_versions",
    "materialize",
    "output_root",
    "read_latest",
    "read_star",
    "read_table",
    "write_version",
]
