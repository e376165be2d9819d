"""DuckDB SQL for the ordering and feature jobs. Each rolling window is computed with a self-join."""

from cardtrail.plans.shared_sql import window

_KEYS = {
    "account": "account_number",
    "merchant": "merchant_id",
    "d2": "account_number, merchant_id",
}
_SINGLE_KEY_ENTITIES = ("account", "merchant")
_MONEY, _COUNT = "DECIMAL(38, 2)", "BIGINT"
_VALUES = {"amount": ("transaction_amount", _MONEY), "fraud": ("is_fraud::INT", _COUNT)}

# Window definition: (entity, value expression, sum type, width, sum column, count column).
_WindowStep = tuple[str, str, str, int | str, str, str]


def _chain_windows(
    steps: list[_WindowStep],
    select_list: str,
    source: str = "card_txns",
    time_col: str = "transaction_date_time",
) -> str:
    """Build a query with one CTE per window, so each window can aggregate the output of earlier ones."""
    ctes = [f"step0 AS MATERIALIZED (SELECT * FROM {source})"]
    for i, (entity, value_expr, sum_type, width, sum_col, count_col) in enumerate(
        steps
    ):
        window_sql = window(f"step{i}", _KEYS[entity], value_expr, width, time_col)
        ctes.append(f"""step{i + 1} AS MATERIALIZED (
                SELECT step{i}.*, w.s::{sum_type} AS {sum_col}, w.n AS {count_col}
                FROM step{i} LEFT JOIN {window_sql} w USING (txn_id))""")
    return f"WITH {', '.join(ctes)} SELECT txn_id, {select_list} FROM step{len(steps)}"


def _output_columns(steps: list[_WindowStep]) -> str:
    return ", ".join(f"{sum_col}, {count_col}" for *_, sum_col, count_col in steps)


def _row_and_time_steps(
    entity: str, name: str, value_expr: str, sum_type: str, interval: str = "2 DAY"
) -> list[_WindowStep]:
    return [
        (
            entity,
            value_expr,
            sum_type,
            3,
            f"ma_{name}_{entity}",
            f"man_{name}_{entity}",
        ),
        (
            entity,
            value_expr,
            sum_type,
            interval,
            f"rw_{name}_{entity}",
            f"rwn_{name}_{entity}",
        ),
    ]


def _feature_set_steps(name: str) -> list[_WindowStep]:
    value_expr, sum_type = _VALUES[name]
    steps = [
        step
        for entity in _KEYS
        for step in _row_and_time_steps(entity, name, value_expr, sum_type)
    ]
    for entity in _SINGLE_KEY_ENTITIES:
        steps += _row_and_time_steps(
            entity, f"rw_{name}", f"rw_{name}_{entity}", sum_type
        )
        steps += _row_and_time_steps(
            entity, f"rwn_{name}", f"rwn_{name}_{entity}", _COUNT
        )
    return steps


_ENTITY_STEPS = [
    (
        entity,
        *_VALUES[name],
        width,
        f"{stat}_{name}_{entity}_{suffix}",
        f"{stat}n_{name}_{entity}_{suffix}",
    )
    for entity in _SINGLE_KEY_ENTITIES
    for name in _VALUES
    for stat, width, suffix in [
        ("ma", 3, 3),
        ("ma", 10, 10),
        ("rw", "2 DAY", "2d"),
        ("rw", "30 DAY", "30d"),
    ]
]
_PAIR_STEPS = [
    step
    for name in _VALUES
    for step in _row_and_time_steps("d2", name, *_VALUES[name], "30 DAY")
]
_FIRST_ORDER_STEPS = [
    (e, *_VALUES["amount"], f"{d} DAY", f"rw{d}d_{e}", f"rwn{d}d_{e}")
    for e in _SINGLE_KEY_ENTITIES
    for d in (2, 7)
]
_SECOND_ORDER_STEPS = [
    (
        e,
        f"{inner_stat}{days}d_{e}",
        sum_type,
        width,
        f"{sum_prefix}_of_{inner_stat}{days}d_{e}",
        f"{count_prefix}_of_{inner_stat}{days}d_{e}",
    )
    for e in _SINGLE_KEY_ENTITIES
    for sum_prefix, count_prefix, width, days in [
        ("ma3", "man3", 3, 7),
        ("rw2d", "rwn2d", "2 DAY", 2),
        ("rw7d", "rwn7d", "7 DAY", 7),
    ]
    for inner_stat, sum_type in [("rw", _MONEY), ("rwn", _COUNT)]
]
_CROSS_ENTITY_STEPS = [
    *(
        (e, *_VALUES["fraud"], "2 DAY", f"{e}_fraud", f"{e}_labelled")
        for e in _SINGLE_KEY_ENTITIES
    ),
    *_row_and_time_steps("account", "merchant_fraud_by", "merchant_fraud", _COUNT),
    *_row_and_time_steps("merchant", "account_fraud_by", "account_fraud", _COUNT),
]

_TIE_BROKEN_TXNS = """(
    SELECT *, account_number IS NOT NULL AND transaction_date_time IS NOT NULL AS placed,
           CASE WHEN placed THEN row_number() OVER (tie ORDER BY txn_id) - 1 END AS sequence,
           CASE WHEN placed THEN count(*) OVER tie END AS simultaneous_trans,
           transaction_date_time + to_milliseconds(coalesce(sequence, 0)) AS shifted_time
    FROM card_txns WINDOW tie AS (PARTITION BY account_number, transaction_date_time))"""


def _calendar_columns(time_col: str, prefix: str = "") -> str:
    date_parts = {
        "year": "year({})",
        "month": "month({})",
        "day": "day({})",
        "weekday": "isodow({}) - 1",
    }
    return ", ".join(
        f'({template.format(time_col)})::INT AS "{prefix}{name}"'
        for name, template in date_parts.items()
    )


SORT_ENTITY_TIME = """
    SELECT txn_id,
           row_number() OVER (ORDER BY account_number NULLS LAST, transaction_date_time NULLS LAST, txn_id) - 1
               AS position,
           account_number, transaction_date_time
    FROM card_txns"""

SEPARATE_SIMULTANEOUS = f"""
    SELECT txn_id, sequence, simultaneous_trans, shifted_time,
           CASE WHEN placed
                THEN row_number() OVER (PARTITION BY account_number, placed ORDER BY shifted_time, txn_id) - 1
           END AS account_position
    FROM {_TIE_BROKEN_TXNS}"""

ROLLING_ROWS = f"""
    SELECT txn_id, s AS ma_amount, n AS man_amount
    FROM card_txns LEFT JOIN {window("card_txns", "account_number", "transaction_amount", 3)} USING (txn_id)"""

ROLLING_TIME = f"""
    SELECT txn_id, s AS rw_amount, n AS rwn_amount, total AS window_amount
    FROM card_txns LEFT JOIN {window("card_txns", "account_number", "transaction_amount", "2 DAY")} USING (txn_id)"""

ENTITY_FEATURES = _chain_windows(_ENTITY_STEPS, _output_columns(_ENTITY_STEPS))

PAIR_FEATURES = _chain_windows(_PAIR_STEPS, _output_columns(_PAIR_STEPS))

SECOND_ORDER_FEATURES = _chain_windows(
    _FIRST_ORDER_STEPS + _SECOND_ORDER_STEPS, _output_columns(_SECOND_ORDER_STEPS)
)

ROLLING_FEATURE_SET = _chain_windows(
    _feature_set_steps("fraud"), _output_columns(_feature_set_steps("fraud"))
)

CROSS_ENTITY_FEATURES = _chain_windows(
    _CROSS_ENTITY_STEPS,
    """merchant_fraud, account_fraud, rw_merchant_fraud_by_account, ma_merchant_fraud_by_account,
       rw_account_fraud_by_merchant, ma_account_fraud_by_merchant""",
)

BUILD_FEATURE_TABLE = _chain_windows(
    _feature_set_steps("amount"),
    f"shifted_time, {_output_columns(_feature_set_steps('amount'))}, {_calendar_columns('shifted_time')}",
    _TIE_BROKEN_TXNS,
    "shifted_time",
)

FRAUD_LINK_DISTANCE = """
    WITH RECURSIVE ends AS (
        SELECT txn_id, transaction_date_time AS t, 'account' AS kind, account_number AS id FROM card_txns
        UNION ALL SELECT txn_id, transaction_date_time, 'merchant', merchant_id FROM card_txns),
    links AS MATERIALIZED (
        SELECT a.txn_id AS later, b.txn_id AS earlier FROM ends a JOIN ends b USING (kind, id)
        WHERE b.t > a.t - INTERVAL 2 DAY AND (b.t < a.t OR b.t = a.t AND b.txn_id < a.txn_id)),
    reached(txn_id, hops) AS (
        SELECT txn_id, 0 FROM card_txns WHERE is_fraud
        UNION SELECT later, hops + 1 FROM reached JOIN links ON earlier = txn_id WHERE hops < 4)
    SELECT txn_id, min(nullif(hops, 0)) AS hops FROM card_txns LEFT JOIN reached USING (txn_id) GROUP BY txn_id"""

CALENDAR_FEATURES = f"""
    SELECT message_id, txn_id, {_calendar_columns("transaction_date_time")}, {_calendar_columns("sent_at", "sent_")} FROM txn_feed"""


def _point_in_time_counts(entity: str, key: str) -> str:
    count_exprs = {
        "rows": "known.txn_id",
        "labelled": "known.is_fraud",
        "frauds": "nullif(known.is_fraud, false)",
    }
    has_key_and_time = (
        f"bool_and(new.{key} IS NOT NULL AND new.transaction_date_time IS NOT NULL)"
    )
    return f"""
SELECT new.txn_id,
  {", ".join(f"if({has_key_and_time}, count({expr}), NULL) AS {entity}_{name}" for name, expr in count_exprs.items())}
FROM arrivals AS new LEFT JOIN versions AS known
  ON known.{key} = new.{key} AND known.sent_at < new.sent_at AND new.sent_at <= known.replaced_at
  AND known.transaction_date_time > new.transaction_date_time - INTERVAL 48 HOUR
  AND (known.transaction_date_time, known.txn_id) < (new.transaction_date_time, new.txn_id)
GROUP BY new.txn_id"""


POINT_IN_TIME_FRAUD_FEATURES = f"""
WITH versions AS (
  SELECT *,
    lead(sent_at, 1, TIMESTAMP 'infinity') OVER (PARTITION BY txn_id ORDER BY sent_at, message_id) AS replaced_at
  FROM (SELECT *, TIMESTAMP '-infinity' AS sent_at FROM card_txns UNION ALL BY NAME SELECT * FROM txn_feed)
), arrivals AS (
  SELECT * FROM txn_feed ANTI JOIN card_txns USING (txn_id)
  QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY sent_at, message_id) = 1
)
SELECT * FROM (SELECT txn_id, sent_at AS as_of FROM arrivals)
JOIN ({_point_in_time_counts("account", "account_number")}) USING (txn_id)
JOIN ({_point_in_time_counts("merchant", "merchant_id")}) USING (txn_id)
"""
