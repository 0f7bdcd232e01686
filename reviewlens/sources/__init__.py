"""Input tables: explicit schemas and readers."""

from reviewlens.sources.schemas import (BUSINESS_SCHEMA, FEED_RECORD_SCHEMA,
                                        REVIEW_FEED_SCHEMA, REVIEW_SCHEMA,
                                        TABLE_SCHEMAS, USERS_SCHEMA)
from reviewlens.sources.readers import (read_json, read_table, read_tables,
                                        scan_format, table_path)

__all__ = [
    "BUSINESS_SCHEMA", "USERS_SCHEMA", "REVIEW_SCHEMA", "REVIEW_FEED_SCHEMA",
    "FEED_RECORD_SCHEMA", "TABLE_SCHEMAS", "read_table", "read_tables",
    "read_json", "scan_format", "table_path",
]
