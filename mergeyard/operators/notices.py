"""Queue deliveries: collapse stored copies, parse notification bodies against a declared schema.

A body is usable when it is one JSON object whose ``Records`` is a non-empty array and whose first
element holds ``s3.bucket.name`` as a string and ``s3.object.key`` as a string or number; later
elements may be anything. Every other body (null, empty, plain text, JSON with text after it, ``{}``, an empty or
non-array ``Records``, test events) is kept as a row marked invalid; parsing never fails a job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_RECORD = T.StructType([
    T.StructField("eventVersion", T.StringType()),
    T.StructField("eventSource", T.StringType()),
    T.StructField("awsRegion", T.StringType()),
    T.StructField("eventTime", T.StringType()),
    T.StructField("eventName", T.StringType()),
    T.StructField("s3", T.StructType([
        T.StructField("configurationId", T.StringType()),
        T.StructField("bucket", T.StructType([
            T.StructField("name", T.StringType()),
            T.StructField("arn", T.StringType()),
        ])),
        T.StructField("object", T.StructType([
            # Declared as text: a numeric key is read as its decimal digits.
            T.StructField("key", T.StringType()),
            T.StructField("size", T.LongType()),
            T.StructField("eTag", T.StringType()),
            T.StructField("sequencer", T.StringType()),
        ])),
    ])),
])

NOTICE_COLUMNS = ("delivery_seq", "msg_id", "received_at", "receive_count", "body")


def distinct_deliveries(notices: DataFrame) -> DataFrame:
    """One row per ``delivery_seq``: rows sharing it are copies of one delivery."""
    return notices.select(*NOTICE_COLUMNS).dropDuplicates(["delivery_seq"])


def iso_instant(text: Column) -> Column:
    """ISO-8601 text as a timestamp, read as UTC when it carries no offset; null if malformed."""
    zoned = F.when(text.rlike(r"(Z|[+-]\d\d(:?\d\d)?)\z"), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(r"^\d{4}-\d\d-\d\dT\d\d:\d\d"), zoned.try_cast("timestamp"))


def with_parsed_body(df: DataFrame, body: str = "body") -> DataFrame:
    """Append ``_n`` (the parsed body) and ``_r0`` (its first record, null unless it names a bucket and a
    key of the right types)."""
    text = F.col(body)
    # In brackets, text after the JSON value makes the whole unreadable or longer than one element.
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    elements = F.try_variant_get(F.try_parse_json(F.when(alone, text)), "$.Records", "array<variant>")
    records = F.transform(elements, lambda r: F.from_json(F.to_json(r), _RECORD))
    kind = lambda path: F.schema_of_variant(F.try_variant_get(F.get("_raw", F.lit(0)), path, "variant"))
    named = (kind("$.s3.bucket.name") == "STRING") & kind("$.s3.object.key").rlike(r"\A(STRING|BIGINT|DECIMAL|DOUBLE|FLOAT)")
    return (df.withColumn("_raw", elements).withColumn("_n", F.struct(records.alias("Records")))
            .withColumn("_r0", F.when(named, F.get(F.col("_n.Records"), 0))).drop("_raw"))


def decoded(key: Column) -> Column:
    """A URL-encoded key as text; null if its bytes are not UTF-8."""
    text = F.try_url_decode(key)
    broken = text.contains("\ufffd") & ~key.contains("\ufffd") & ~F.upper(key).contains("%EF%BF%BD")
    return F.when(~broken, text)


def notice_fields(first: Column, records: Column) -> dict[str, Column]:
    valid = (
        first.isNotNull()
        & first["s3"]["bucket"]["name"].isNotNull()
        & first["s3"]["object"]["key"].isNotNull()
    )
    key = first["s3"]["object"]["key"]
    return {
        "is_valid": F.coalesce(valid, F.lit(False)),
        "bucket": F.when(valid, first["s3"]["bucket"]["name"]),
        "object_key": F.when(valid, key),
        "decoded_key": F.when(valid, decoded(key)),
        "record_count": F.when(valid, F.size(records)).cast("int"),
        "event_time": F.when(valid, iso_instant(first["eventTime"])),
        "notice_size": F.when(valid, first["s3"]["object"]["size"]),
        "notice_etag": F.when(valid, first["s3"]["object"]["eTag"]),
    }


def parse_notices(notices: DataFrame, keep_extra: bool = False) -> DataFrame:
    """Parse every distinct delivery's body.

    Columns: delivery_seq, msg_id, received_at, is_valid, bucket, object_key, decoded_key,
    record_count, event_time (plus notice_size, notice_etag and the raw records with
    ``keep_extra``).
    """
    df = with_parsed_body(distinct_deliveries(notices))
    fields = notice_fields(F.col("_r0"), F.col("_n.Records"))
    cols = [F.col("delivery_seq"), F.col("msg_id"), F.col("received_at"), F.col("receive_count")]
    cols += [fields[k].alias(k) for k in ("is_valid", "bucket", "object_key", "decoded_key", "record_count",
                                          "event_time", "notice_size", "notice_etag")]
    if keep_extra:
        cols.append(F.col("_n.Records").alias("records"))
    return df.select(*cols)


PARSE_NOTICES_COLUMNS = ("delivery_seq", "msg_id", "received_at", "is_valid", "bucket", "object_key",
                         "decoded_key", "record_count", "event_time")


def dedupe_deliveries(notices: DataFrame) -> DataFrame:
    """One row per message: its first delivery (by received_at, then delivery_seq), the number of
    distinct deliveries and of stored rows."""
    per_delivery = notices.groupBy("msg_id", "delivery_seq").agg(
        F.count(F.lit(1)).alias("rows"), F.min("received_at").alias("received_at")
    )
    return per_delivery.groupBy("msg_id").agg(
        F.min(F.struct("received_at", "delivery_seq")).alias("first"),
        F.count(F.lit(1)).alias("deliveries"),
        F.sum("rows").alias("stored_rows"),
    ).select(
        "msg_id",
        F.col("first.delivery_seq").alias("first_delivery_seq"),
        F.col("first.received_at").alias("first_received_at"),
        "deliveries",
        "stored_rows",
        (F.col("deliveries") > 1).alias("redelivered"),
    )
