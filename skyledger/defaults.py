"""Default settings for a standard deployment. Override them with job arguments."""

ZONE = "Asia/Ho_Chi_Minh"
TOPIC = "weather_topic"
RECORD_SCHEMA_ID = 1
KEY_TABLE = "weather_data"
MAX_ROWS_PER_FILE = 1_000_000
# Small-file thresholds: a shuffle is worthwhile to avoid or compact files below these sizes.
MIN_ROWS_PER_FILE = 32_000
MIN_FILE_BYTES = 2**19
# A task needs about 600 MB to sort this many rows. Beyond that, spills cost as much as a shuffle.
MAX_ROWS_PER_SORT = 2_000_000

# Process backlogs in micro-batches of about this size to limit reprocessing after a failure.
MAX_BATCH_BYTES = 64 * 2**30
MAX_BATCH_MESSAGES = 1_000_000_000
