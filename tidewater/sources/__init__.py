"""Sources: the landing zone's tables, notifications and allow-lists."""

from tidewater.sources.lookups import allowed_key_tables, allowed_keys, lookup_table_load
from tidewater.sources.tables import TOPIC_TABLES, LandingZone, read_table

__all__ = [
    "TOPIC_TABLES",
    "LandingZone",
    "allowed_key_tables",
    "allowed_keys",
    "read_table",
]
