"""Declared schemas of the export and of every table the jobs write.

Reading with a declared schema avoids inference scans, pins types (for example
``event_date`` stays a string even where it looks like an integer) and lets the
Parquet reader prune nested fields that a job never touches.
"""

from pyspark.sql import types as T

PARAM_VALUE = T.StructType(
    [
        T.StructField("string_value", T.StringType()),
        T.StructField("int_value", T.LongType()),
        T.StructField("double_value", T.DoubleType()),
    ]
)

EVENT_PARAMS = T.ArrayType(
    T.StructType([T.StructField("key", T.StringType()), T.StructField("value", PARAM_VALUE)])
)

RAW_EVENTS = T.StructType(
    [
        T.StructField("event_date", T.StringType()),
        T.StructField("event_timestamp", T.LongType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("user_pseudo_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("event_params", EVENT_PARAMS),
        T.StructField(
            "traffic_source",
            T.StructType(
                [T.StructField("source", T.StringType()), T.StructField("medium", T.StringType())]
            ),
        ),
        T.StructField("geo", T.StructType([T.StructField("country", T.StringType())])),
        T.StructField("event_bundle_sequence_id", T.LongType()),
        T.StructField("event_server_timestamp_offset", T.LongType()),
        T.StructField("platform", T.StringType()),
        T.StructField(
            "device",
            T.StructType(
                [
                    T.StructField("category", T.StringType()),
                    T.StructField("operating_system", T.StringType()),
                    T.StructField("language", T.StringType()),
                ]
            ),
        ),
        T.StructField("stream_id", T.StringType()),
    ]
)

RAW_COLUMNS = [f.name for f in RAW_EVENTS.fields]

FLAT_EVENTS = T.StructType(
    [
        T.StructField("event_date", T.StringType()),
        T.StructField("event_date_parsed", T.DateType()),
        T.StructField("event_timestamp", T.LongType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("fintech_event_name", T.StringType()),
        T.StructField("user_pseudo_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("page_location", T.StringType()),
        T.StructField("ga_session_id", T.LongType()),
        T.StructField("engagement_time_msec", T.LongType()),
        T.StructField("deposit_amount_usd", T.LongType()),
        T.StructField("traffic_source", T.StringType()),
        T.StructField("traffic_medium", T.StringType()),
        T.StructField("country", T.StringType()),
    ]
)

FLAT_COLUMNS = [f.name for f in FLAT_EVENTS.fields]

SESSIONS = T.StructType(
    [
        T.StructField("user_pseudo_id", T.StringType()),
        T.StructField("ga_session_id", T.LongType()),
        T.StructField("session_start", T.TimestampType()),
        T.StructField("session_end", T.TimestampType()),
        T.StructField("total_engagement_ms", T.LongType()),
        T.StructField("unique_event_types", T.LongType()),
        T.StructField("total_events", T.LongType()),
        T.StructField("landing_page", T.StringType()),
        T.StructField("first_touch_source", T.StringType()),
        T.StructField("first_touch_medium", T.StringType()),
        T.StructField("had_deposit", T.BooleanType()),
        T.StructField("is_bounce", T.BooleanType()),
        T.StructField("session_duration_seconds", T.LongType()),
    ]
)

FEATURE_STORE = T.StructType(
    [
        T.StructField("user_pseudo_id", T.StringType()),
        T.StructField("first_seen", T.LongType()),
        T.StructField("last_seen", T.LongType()),
        T.StructField("total_sessions", T.LongType()),
        T.StructField("total_events", T.LongType()),
        T.StructField("total_engagement_ms", T.LongType()),
        T.StructField("purchase_sessions", T.LongType()),
        T.StructField("cart_sessions", T.LongType()),
        T.StructField("unique_pages_viewed", T.LongType()),
        T.StructField("primary_country", T.StringType()),
        T.StructField("days_since_last_visit", T.LongType()),
        T.StructField("days_since_first_visit", T.LongType()),
        T.StructField("avg_session_duration_seconds", T.DoubleType()),
        T.StructField("purchase_rate", T.DoubleType()),
        T.StructField("cart_rate", T.DoubleType()),
        T.StructField("sessions_per_day", T.DoubleType()),
        T.StructField("churned", T.LongType()),
    ]
)

FEATURE_COLUMNS = [f.name for f in FEATURE_STORE.fields]

COEFFICIENTS = T.StructType(
    [
        T.StructField("processed_input", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("weight", T.DoubleType()),
        T.StructField("standard_error", T.DoubleType()),
        T.StructField("p_value", T.DoubleType()),
    ]
)
