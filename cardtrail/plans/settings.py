"""Column names, keys, defaults and I/O helpers shared by the jobs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from cardtrail.schema import Roles
from cardtrail.sources.tables import read_table
from cardtrail.storage.scratch import new_scratch_path

TXN_ID = Roles.row_id
TIME = Roles.time
AMOUNT = Roles.amount
LABEL = Roles.label
ACCOUNT = "account_number"
CUSTOMER = "customer_id"
MERCHANT = "merchant_id"
MERCHANT_NAME = "merchant_name"

IDS = (TXN_ID, ACCOUNT, CUSTOMER, MERCHANT)
PAIR_KEY = (ACCOUNT, MERCHANT)
MATCH_KEY = (ACCOUNT, MERCHANT, AMOUNT)
CORE_COLUMNS = (ACCOUNT, MERCHANT, TIME, AMOUNT, LABEL)
ENTITIES = {"account": (ACCOUNT,), "merchant": (MERCHANT,)}

FEATURES = (AMOUNT, "credit_limit", "current_balance", "distance_km", "failed_attempts")
CATEGORIES = ("transaction_type", "merchant_category", "entry_mode", "card_present")
SCORERS = {"network": "network_score", "issuer": "issuer_score"}

FOLDS = 3
SEED = 42


def read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the transaction history, with one row per transaction."""
    return read_table(spark, data_dir, "card_txns")


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the message feed of new and corrected transactions."""
    return read_table(spark, data_dir, "txn_feed")


def store_path(spark: SparkSession, store: str | None, name: str) -> str:
    """Return the storage path for table or model ``name``. Without ``store``, each call uses a new scratch directory."""
    path = f"{(store or new_scratch_path(spark, 'store')).rstrip('/')}/{name}"
    logging.getLogger(__name__).info("keeping %s at %s", name, path)
    return path
