"""DuckDB reference queries for the expected output of the streaming jobs once all input is processed."""

from cardtrail.plans.features_sql import ROLLING_TIME
from cardtrail.plans.shared_sql import (
    CONFUSION_METRICS,
    MATCH_CONDITION,
    NUMERIC_COLUMNS,
    CHARGE_REVERSAL_CTES,
    LATEST_VERSIONS_CTE,
    compare_with_previous_sql,
    flagged,
    unpivot_features,
)

STREAM_FLAG_REPEATS = f"""
    SELECT txn_id, previous_txn_id, time_diff, account_number, merchant_id, transaction_amount
    FROM {compare_with_previous_sql("card_txns")} WHERE repeated"""

STREAM_ROLLING_TIME = f"SELECT txn_id, rw_amount, rwn_amount FROM ({ROLLING_TIME})"

STREAM_RECONCILE_REVERSALS = f"""
    WITH {CHARGE_REVERSAL_CTES}
    SELECT r.txn_id AS reversal_txn_id, r.account_number, r.merchant_id, r.transaction_amount,
           count(c.txn_id) AS charge_count, min(c.txn_id) AS first_charge_txn_id,
           if(charge_count > 0, 'both', 'right_only') AS merge_reversal
    FROM reversals r LEFT JOIN charges c ON {MATCH_CONDITION} GROUP BY 1, 2, 3, 4"""

STREAM_UPSERT_FEED = f"""
    WITH {LATEST_VERSIONS_CTE}, versions AS (SELECT txn_id, count(DISTINCT message_id) AS version_count FROM txn_feed GROUP BY ALL)
    SELECT txn_id, message_id, sent_at, version_count, winners.* EXCLUDE (txn_id, message_id, sent_at)
    FROM winners JOIN versions USING (txn_id)"""

STREAM_DAILY_PROFILE = f"""
    WITH messages AS (SELECT DISTINCT * FROM txn_feed)
    SELECT sent_at::DATE AS sent_date, feature AS column_name, count(x) AS value_count,
           count(*) - count(x) AS missing_count, avg(x) AS mean, stddev_samp(x) AS std,
           min(x) AS min_value, max(x) AS max_value
    FROM ({unpivot_features("messages", NUMERIC_COLUMNS, "sent_at")}) GROUP BY ALL"""

STREAM_DAILY_PRECISION_F1 = f"""
    WITH {LATEST_VERSIONS_CTE}
    SELECT transaction_date_time::DATE AS txn_date, {CONFUSION_METRICS}
    FROM (SELECT *, {flagged("network_score", "0.05")} AS flagged FROM winners)
    WHERE is_fraud IS NOT NULL AND transaction_date_time IS NOT NULL GROUP BY txn_date"""
