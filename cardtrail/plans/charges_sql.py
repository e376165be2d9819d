"""DuckDB SQL reference implementations of the reversal and duplicate charge jobs."""

from cardtrail.plans.profiling_sql import histogram
from cardtrail.plans.shared_sql import (
    MATCH_CONDITION,
    CHARGE_REVERSAL_CTES,
    compare_with_previous_sql,
)

_NOT_REVERSED = f"NOT EXISTS (SELECT 1 FROM reversals r WHERE {MATCH_CONDITION})"

RECONCILE_REVERSALS = f"""
    WITH {CHARGE_REVERSAL_CTES}
    SELECT c.txn_id AS charge_txn_id, r.txn_id AS reversal_txn_id,
           CASE WHEN r.txn_id IS NULL THEN 'left_only' WHEN c.txn_id IS NULL THEN 'right_only' ELSE 'both' END
               AS merge_reversal,
           coalesce(c.account_number, r.account_number) AS account_number,
           coalesce(c.merchant_id, r.merchant_id) AS merchant_id,
           coalesce(c.transaction_amount, r.transaction_amount) AS transaction_amount,
           c.transaction_date_time, c.transaction_type, c.is_fraud
    FROM charges c FULL JOIN reversals r ON {MATCH_CONDITION}"""

REVERSED_TRANSACTIONS = f"""
    WITH {CHARGE_REVERSAL_CTES} SELECT c.*, r.txn_id AS reversal_txn_id FROM charges c JOIN reversals r ON {MATCH_CONDITION}"""

UNMATCHED_REVERSALS = f"WITH {CHARGE_REVERSAL_CTES} SELECT * FROM reversals r WHERE NOT EXISTS (SELECT 1 FROM charges c WHERE {MATCH_CONDITION})"

UNREVERSED_TRANSACTIONS = (
    f"WITH {CHARGE_REVERSAL_CTES} SELECT * FROM charges c WHERE {_NOT_REVERSED}"
)

REVERSAL_SUMMARY = f"""
    WITH {CHARGE_REVERSAL_CTES},
    judged AS (
        SELECT *, (SELECT count(*) FROM reversals r WHERE {MATCH_CONDITION}) AS pairs, 'reversed' AS hit, 'unreversed' AS miss
        FROM charges c
        UNION ALL
        SELECT *, (SELECT count(*) FROM charges c WHERE {MATCH_CONDITION}), 'matched_reversal', 'unmatched_reversal'
        FROM reversals r
        UNION ALL
        SELECT *, 0, NULL, 'verification' FROM card_txns WHERE transaction_type = 'ADDRESS_VERIFICATION')
    SELECT date_trunc('month', transaction_date_time)::DATE AS month_start, if(pairs > 0, hit, miss) AS status,
           count(*) AS txn_count, coalesce(sum(transaction_amount), 0) AS total_amount, sum(pairs)::BIGINT AS pair_count
    FROM judged GROUP BY ALL"""

FLAG_REPEATS = f"""
    SELECT txn_id, time_diff, coalesce(same_amount, false) AS same_amount_next, coalesce(repeated, false) AS repeated
    FROM card_txns LEFT JOIN {compare_with_previous_sql("card_txns")} USING (txn_id)"""

REPEAT_THRESHOLD_SWEEP = f"""
    SELECT seconds::INT AS threshold_seconds, count(txn_id) AS repeat_count,
           coalesce(sum(transaction_amount), 0) AS repeat_amount
    FROM range(0, 601, 30) t(seconds) LEFT JOIN {compare_with_previous_sql("card_txns")} ON same_amount AND time_diff < seconds
    GROUP BY seconds"""

REPEAT_GAP_HISTOGRAM = histogram(
    f"""
    SELECT least(gap, 600000000) AS v, transaction_amount AS amount, time_diff > 600 AS above
    FROM {compare_with_previous_sql("card_txns")} WHERE same_amount""",
    1_000_000,
)

REPEAT_EXPOSURE_BY_MERCHANT = f"""
    WITH {CHARGE_REVERSAL_CTES},
    judged AS (
        SELECT *, txn_id IN (SELECT txn_id FROM {compare_with_previous_sql("card_txns")} WHERE repeated) AS again, {_NOT_REVERSED} AS stands
        FROM charges c WHERE merchant_id IS NOT NULL)
    SELECT merchant_id, count(*) AS charge_count, count(*) FILTER (again) AS repeat_count,
           coalesce(sum(transaction_amount) FILTER (again), 0) AS repeat_amount,
           count(DISTINCT account_number) FILTER (again) AS repeat_accounts,
           count(*) FILTER (again AND stands) AS open_count,
           coalesce(sum(transaction_amount) FILTER (again AND stands), 0) AS open_amount
    FROM judged GROUP BY merchant_id"""

CLEAN_CHARGES = f"""
    WITH {CHARGE_REVERSAL_CTES}, standing AS (SELECT * FROM charges c WHERE {_NOT_REVERSED})
    SELECT txn_id, account_number, merchant_id, transaction_date_time, transaction_amount, is_fraud
    FROM standing WHERE txn_id NOT IN (SELECT txn_id FROM {compare_with_previous_sql("standing")} WHERE repeated)"""
