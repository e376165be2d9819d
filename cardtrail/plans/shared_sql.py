"""DuckDB SQL fragments shared across queries. They favour readability over performance."""

from cardtrail.plans.settings import FEATURES

CANDIDATE_FEATURES = (*FEATURES, "surcharge")
NUMERIC_COLUMNS = (*CANDIDATE_FEATURES, "network_score", "issuer_score")


def finite(column: str) -> str:
    """Build an expression that casts the column to DOUBLE and replaces NaN and infinities with NULL."""
    return f"CASE WHEN isfinite({column}::DOUBLE) THEN {column}::DOUBLE END"


def unpivot_features(
    table: str, columns: tuple[str, ...], passthrough_cols: str
) -> str:
    """Build a query that unpivots ``columns`` to ``passthrough_cols``, ``feature`` and the finite value ``x``."""
    return " UNION ALL ".join(
        f"SELECT {passthrough_cols}, '{c}' AS feature, {finite(c)} AS x FROM {table}"
        for c in columns
    )


def window(
    table: str,
    partition_keys: str,
    value_expr: str,
    width: int | str,
    time_col: str = "transaction_date_time",
) -> str:
    """Build a subquery of rolling aggregates for each ``txn_id`` with non-null partition keys and timestamp.

    The sum ``s`` excludes the current row; the count ``n`` and the sum ``total`` include it.
    ``width`` is a number of rows or an interval such as ``2 DAY``.
    """
    not_null_condition = " AND ".join(
        f"{column} IS NOT NULL" for column in [*partition_keys.split(", "), time_col]
    )
    frame_condition = (
        f"b.place > a.place - {width}"
        if isinstance(width, int)
        else f"b.t > a.t - INTERVAL {width}"
    )
    return f"""(
        WITH r AS (
            SELECT txn_id, {partition_keys}, {time_col} AS t, {value_expr} AS v,
                   row_number() OVER (PARTITION BY {partition_keys} ORDER BY {time_col}, txn_id) AS place
            FROM {table} WHERE {not_null_condition})
        SELECT a.txn_id, coalesce(sum(b.v), 0) - a.v AS s, count(b.v) AS n, coalesce(sum(b.v), 0) AS total
        FROM r a JOIN r b USING ({partition_keys}) WHERE b.place <= a.place AND {frame_condition}
        GROUP BY a.txn_id, a.v)"""


def flagged(score: str, threshold: str) -> str:
    """Build the predicate ``score >= threshold``, which is false for NULL and NaN scores."""
    return f"coalesce({score} >= {threshold} AND NOT isnan({score}), false)"


CONFUSION_METRICS = """
    count(*) FILTER (flagged AND is_fraud) AS tp, count(*) FILTER (flagged AND NOT is_fraud) AS fp,
    count(*) FILTER (NOT flagged AND is_fraud) AS fn, count(*) FILTER (NOT flagged AND NOT is_fraud) AS tn,
    coalesce(tp / nullif(tp + fp, 0), 0) AS "precision", coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1"""

FOLD_CTES = """
    ranked AS (
        SELECT customer_id, min(transaction_date_time) AS first_seen, count(*) OVER () AS u,
               row_number() OVER (ORDER BY min(transaction_date_time) NULLS LAST, customer_id) - 1 AS entity_rank
        FROM card_txns WHERE customer_id IS NOT NULL GROUP BY customer_id),
    folds AS (
        SELECT fold::INT AS fold, customer_id,
               CASE WHEN entity_rank < u - (3 - fold) * (u // 4) THEN 'train' ELSE 'test' END AS role,
               entity_rank, first_seen
        FROM ranked JOIN range(3) f(fold) ON entity_rank < u - (2 - fold) * (u // 4)),
    samples AS (SELECT fold, role, t.* FROM folds JOIN card_txns t USING (customer_id))"""

CHARGE_REVERSAL_CTES = """
    reversals AS (SELECT * FROM card_txns WHERE transaction_type = 'REVERSAL'),
    charges AS (
        SELECT * FROM card_txns WHERE coalesce(transaction_type NOT IN ('REVERSAL', 'ADDRESS_VERIFICATION'), true))"""

MATCH_CONDITION = """
    c.account_number IS NOT DISTINCT FROM r.account_number AND c.merchant_id IS NOT DISTINCT FROM r.merchant_id
    AND c.transaction_amount IS NOT DISTINCT FROM r.transaction_amount"""

LATEST_VERSIONS_CTE = """
    winners AS (
        SELECT * FROM txn_feed
        QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY sent_at DESC, message_id DESC) = 1)"""


def compare_with_previous_sql(table: str) -> str:
    """Build a subquery that compares each transaction with the previous one for the same account and merchant.

    Rows with a null account, merchant or timestamp are excluded.
    """
    return f"""(
        SELECT *, lag(txn_id) OVER w AS previous_txn_id,
               epoch_us(transaction_date_time) - epoch_us(lag(transaction_date_time) OVER w) AS gap,
               gap / 1e6 AS time_diff,
               coalesce(lag(transaction_amount) OVER w = transaction_amount, false) AS same_amount,
               same_amount AND time_diff < 180 AS repeated
        FROM {table}
        WHERE account_number IS NOT NULL AND merchant_id IS NOT NULL AND transaction_date_time IS NOT NULL
        WINDOW w AS (PARTITION BY account_number, merchant_id ORDER BY transaction_date_time, txn_id))"""
