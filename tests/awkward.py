"""Small synthetic test tables with a high rate of edge cases.

Keys are skewed: a third of the rows share one account and merchant, and many of those also share a timestamp and
amount. Time gaps fall exactly on window boundaries, some timestamps fall in a DST gap or before the Unix epoch, and
every column has nulls.
"""

import math
import random
from datetime import datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from cardtrail.schema import FEED_SCHEMA, TRANSACTION_SCHEMA

START = datetime(2024, 3, 6, 2, 30)

_OFFSET_SECONDS = (
    0,
    0,
    0,
    0.000001,
    -0.000001,
    0.001,
    0.002,
    30,
    179.999999,
    180,
    600,
    40_000,
)
_OFFSETS = [timedelta(seconds=seconds) for seconds in _OFFSET_SECONDS]
_AMOUNTS = [
    Decimal(a)
    for a in ("9.99", "9.99", "0.00", "-5.00", "20.00", "500.00", "500.01", "1234.56")
]
_TRANSACTION_TYPES = ["PURCHASE"] * 6 + [
    "REVERSAL",
    "REVERSAL",
    "ADDRESS_VERIFICATION",
    "reversal",
    "REVERSAL ",
    "",
]
_TEXTS = [
    "fuel",
    "Fuel",
    "fuel ",
    "",
    " ",
    "null",
    "café",
    "cafe\u0301",
    "\uffee",
    "\U0001f381",
    "a.b`c",
]


def make_edge_case_record(rng):
    def sample_float(*values):
        return (
            rng.choice([math.nan, math.inf, -math.inf, -0.0])
            if rng.random() < 0.08
            else rng.choice(values)
        )

    account = rng.randrange(30)
    record = {
        "account_number": account,
        "customer_id": account // 2,
        "merchant_id": rng.randrange(-2, 6),
        "transaction_date_time": START
        + timedelta(days=rng.randrange(12))
        + rng.choice(_OFFSETS),
        "transaction_amount": rng.choice(_AMOUNTS),
        "transaction_type": rng.choice(_TRANSACTION_TYPES),
        "merchant_name": rng.choice(_TEXTS),
        "merchant_category": rng.choice(_TEXTS),
        "entry_mode": rng.choice(["chip", "CHIP", "tap"]),
        "card_present": rng.random() < 0.5,
        "credit_limit": rng.choice([400, 2_000, 90_000]),
        "current_balance": sample_float(rng.gauss(0, 900)),
        "distance_km": sample_float(rng.lognormvariate(2, 1.5)),
        "failed_attempts": rng.choice([0] * 9 + [3]),
        "surcharge": rng.choice([None, math.nan]),
        "network_score": sample_float(0.05, 0.5, 1.5, rng.random(), rng.random() / 10),
        "issuer_score": sample_float(rng.randrange(101) / 100),
        "memo": rng.choice(_TEXTS),
        "is_fraud": rng.random() < 0.12 and account % 3 != 1,
    }
    if rng.random() < 0.4:
        record |= {"account_number": 0, "customer_id": 0, "merchant_id": 0}
        if rng.random() < 0.4:
            record |= {
                "transaction_date_time": START + timedelta(days=4),
                "transaction_amount": _AMOUNTS[0],
            }
    if rng.random() < 0.02:
        record["transaction_date_time"] = (
            datetime(1970, 1, 1)
            - timedelta(days=rng.randrange(4))
            + rng.choice(_OFFSETS)
        )
    return {
        name: None if rng.random() < 0.07 else value for name, value in record.items()
    }


def make_edge_case_transactions(count=900, seed=1):
    rng = random.Random(seed)
    rows = [
        {"txn_id": txn_id, **make_edge_case_record(rng)}
        for txn_id in rng.sample(range(-50, 3 * count), count)
    ]
    return pa.Table.from_pylist(rows, to_arrow_schema(TRANSACTION_SCHEMA))


def make_edge_case_feed(existing_txn_ids, count=300, seed=2):
    rng = random.Random(seed)
    txn_ids = [*rng.sample(existing_txn_ids, 25), *range(10**12, 10**12 + 40)]
    messages = []
    for message_id in rng.sample(range(5 * count), count):
        message = {
            "message_id": message_id,
            "sent_at": START + timedelta(days=rng.randrange(0, 20, 3)),
        }
        message |= {
            "txn_id": txn_ids[0] if rng.random() < 0.33 else rng.choice(txn_ids),
            **make_edge_case_record(rng),
        }
        if rng.random() < 0.1:
            message["entry_mode"] = "wearable"
        messages += [message] * rng.choice([1, 1, 1, 2, 5])
    rng.shuffle(messages)
    return pa.Table.from_pylist(messages, to_arrow_schema(FEED_SCHEMA))


def write_edge_case_tables(output_dir, seed=1):
    txns = make_edge_case_transactions(seed=seed)
    pq.write_table(txns, output_dir / "card_txns.parquet")
    pq.write_table(
        make_edge_case_feed(txns["txn_id"].to_pylist(), seed=seed + 1),
        output_dir / "txn_feed.parquet",
    )
    return str(output_dir)
