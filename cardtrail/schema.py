"""Schemas and column roles for the transaction tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Fields of a single transaction. Raw exports use the same names in camelCase.
RECORD_SCHEMA = (
    StructType()
    .add("account_number", LongType())
    .add("customer_id", LongType())
    .add("merchant_id", LongType())
    .add("transaction_date_time", TimestampNTZType())
    .add("transaction_amount", DecimalType(18, 2))
    .add("transaction_type", StringType())
    .add("merchant_name", StringType())
    .add("merchant_category", StringType())
    .add("entry_mode", StringType())
    .add("card_present", BooleanType())
    .add("credit_limit", LongType())
    .add("current_balance", DoubleType())
    .add("distance_km", DoubleType())
    .add("failed_attempts", LongType())
    .add("surcharge", DoubleType())
    .add("network_score", DoubleType())
    .add("issuer_score", DoubleType())
    .add("memo", StringType())
    .add("is_fraud", BooleanType())
)

TRANSACTION_SCHEMA = StructType([StructField("txn_id", LongType()), *RECORD_SCHEMA])
FEED_SCHEMA = StructType(
    [
        StructField("message_id", LongType()),
        StructField("sent_at", TimestampNTZType()),
        *TRANSACTION_SCHEMA,
    ]
)
ARCHIVE_SCHEMA = (
    StructType()
    .add("file_id", LongType())
    .add("file_name", StringType())
    .add("content", BinaryType())
)


@dataclass(frozen=True)
class Roles:
    """Column names used by the operators, configurable to support other schemas.

    ``row_id`` must be unique and non-null because it is the tie-breaker for equal timestamps. ``reversal`` and
    ``verification`` are the values of the ``kind`` column that identify non-charge rows.
    """

    row_id: str = "txn_id"
    time: str = "transaction_date_time"
    amount: str = "transaction_amount"
    kind: str = "transaction_type"
    label: str = "is_fraud"
    reversal: str = "REVERSAL"
    verification: str = "ADDRESS_VERIFICATION"
