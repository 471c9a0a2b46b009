"""Fixed schemas of the message service's records."""

from pyspark.sql import types as T

# One text line of a message file, as a line reader returns it.
LINE = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("file_time", T.TimestampType()),
    ]
)

# One record of the live topic.
RECORD = T.StructType(
    [
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("record_offset", T.LongType()),
        T.StructField("record_time", T.TimestampType()),
        T.StructField("record_key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("topic", T.StringType()),
    ]
)

# A decoded message.
MESSAGE_COLUMNS = [
    "state",
    "county",
    "ts",
    "rank",
    "creator_id",
    "message_id",
    "sender_id",
    "message",
]

# Reasons a line is rejected, in the order they are tested.
MALFORMED = "malformed"
BAD_TIMESTAMP = "bad_timestamp"
MISSING_LOCATION = "missing_location"
REASONS = (MALFORMED, BAD_TIMESTAMP, MISSING_LOCATION)

VIEW_DDL = "state string, county string, date int, count bigint"
