"""Explicit schemas and field names for the data shared between jobs. No schema is inferred."""

# A topic message. ``arrived_at`` is the broker timestamp.
MESSAGE_SCHEMA = "topic STRING, partition_no INT, msg_offset BIGINT, arrived_at TIMESTAMP_NTZ, payload BINARY"

# The composite key that identifies a cell in the wide-column store.
CELL_KEY = ("tablename", "rowkey", "family", "qualifier")

# A row of an exported table scan. Its cells are newline-delimited JSON objects.
SCANNED_ROW_SCHEMA = "rowkey STRING, cells_text STRING"

RATING_SCHEMA = "user_id BIGINT, item_id BIGINT, rating INT, rated_at TIMESTAMP_NTZ"

# The column family for behaviour events and sensor channels.
MAIN_FAMILY = "INFO"

# The fields of a behaviour event in wire order, mapped to their column qualifiers.
EVENT_SEPARATOR = "\x01"
EVENT_QUALIFIERS = {
    "uid": "Uid",
    "behavior": "behavior",
    "aid": "Aid",
    "time_text": "Time",
}

# User and item IDs consist of a letter prefix and a number padded to ID_WIDTH.
USER_PREFIX = "U"
ITEM_PREFIX = "D"
ID_WIDTH = 7

# The 16 vibration channels, mapped to their qualifiers. The last two digits are decimal, not hex.
CHANNEL_QUALIFIERS = {
    f"ch{number:02d}": f"0x000100{number:02d}" for number in range(1, 17)
}
CHANNELS = tuple(CHANNEL_QUALIFIERS)

READING_SCHEMA = "tablename STRING, ts TIMESTAMP_NTZ, " + ", ".join(
    f"{c} DOUBLE" for c in CHANNELS
)
