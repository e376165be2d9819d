"""DuckDB reference queries for the incremental update jobs, written as full rebuilds."""

from cardtrail.plans.shared_sql import LATEST_VERSIONS_CTE, window

MERGE_FEED_INTO_HISTORY = f"""
    WITH {LATEST_VERSIONS_CTE}
    SELECT txn_id, if(txn_id IN (SELECT txn_id FROM card_txns), 'updated', 'inserted') AS origin,
           * EXCLUDE (txn_id, sent_at)
    FROM winners
    UNION ALL BY NAME SELECT 'kept' AS origin, * FROM card_txns ANTI JOIN winners USING (txn_id)"""


def _features(table: str) -> str:
    return f"""
        SELECT txn_id, a.s AS rw_amount_account, a.n AS rwn_amount_account,
               m.s::BIGINT AS rw_fraud_merchant, m.n AS rwn_fraud_merchant
        FROM {table}
        LEFT JOIN {window(table, "account_number", "transaction_amount", "2 DAY")} a USING (txn_id)
        LEFT JOIN {window(table, "merchant_id", "is_fraud::INT", "2 DAY")} m USING (txn_id)"""


REFRESH_ROLLING_FEATURES = f"""
    WITH merged AS ({MERGE_FEED_INTO_HISTORY})
    SELECT txn_id, if(txn_id IN (SELECT txn_id FROM card_txns), 'updated', 'inserted') AS change_kind,
           * EXCLUDE (txn_id)
    FROM ({_features("merged")} EXCEPT {_features("card_txns")})"""
