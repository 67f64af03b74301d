"""Declared schemas of the event tables and of the daily summary table.

The spellings ``reciever_id`` and ``*_recieved`` are part of the data contract
of the upstream tables and are kept as they are.
"""

from pyspark.sql import types as T

FEED_ACTIONS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("post_id", T.LongType()),
        T.StructField("action", T.StringType()),
        T.StructField("time", T.TimestampNTZType()),
        T.StructField("gender", T.IntegerType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("os", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("source", T.StringType()),
    ]
)

MESSAGE_ACTIONS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("reciever_id", T.LongType()),
        T.StructField("time", T.TimestampNTZType()),
        T.StructField("gender", T.IntegerType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("os", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("source", T.StringType()),
    ]
)

MESSAGE_ANSWERS_SCHEMA = T.StructType(MESSAGE_ACTIONS_SCHEMA.fields[:3])

# Measures of the activity cube, in the column order of the summary table.
CUBE_MEASURES = (
    "views",
    "likes",
    "messages_recieved",
    "messages_sent",
    "users_recieved",
    "users_sent",
)

SUMMARY_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("event_date", T.DateType()),
        T.StructField("merged_by", T.StringType()),
        T.StructField("merge_category", T.StringType()),
    ]
    + [T.StructField(m, T.LongType()) for m in CUBE_MEASURES]
)

SUMMARY_COLUMNS = tuple(f.name for f in SUMMARY_TABLE_SCHEMA.fields)

# Demographic segment of a user-day row in the activity cube: labelled gender,
# age band and OS as stored.
SEGMENT_DIMENSIONS = ("gender", "age", "os")
