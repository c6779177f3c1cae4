"""Reading the campaign feeds with their declared schemas, and curating them."""

from offerwatch.sources.schemas import SCHEMAS, TABLE_NAMES, KEY_COLUMNS
from offerwatch.sources.tables import CampaignTables, SchemaMismatch, load_tables, read_table

__all__ = [
    "SCHEMAS",
    "TABLE_NAMES",
    "KEY_COLUMNS",
    "CampaignTables",
    "SchemaMismatch",
    "load_tables",
    "read_table",
]
