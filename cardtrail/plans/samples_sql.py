"""DuckDB SQL for the fold assignment and sampling weight jobs."""

from cardtrail.plans.settings import FEATURES
from cardtrail.plans.shared_sql import FOLD_CTES, finite

ENTITY_TARGET_RATE = """
    SELECT account_number, count(*) AS txn_count, count(is_fraud) AS labelled_count,
           count(*) FILTER (is_fraud) AS fraud_count, avg(is_fraud::INT) AS fraud_rate
    FROM card_txns WHERE account_number IS NOT NULL GROUP BY account_number"""

ROW_SAMPLING_WEIGHTS = f"""
    SELECT txn_id, fraud_rate AS weight, coalesce(fraud_rate, 0) / nullif(sum(fraud_rate) OVER (), 0) AS draw_chance
    FROM card_txns LEFT JOIN ({ENTITY_TARGET_RATE}) USING (account_number)"""

EXPANDING_FOLDS = f"WITH {FOLD_CTES} SELECT * FROM folds"

FOLD_SAMPLES = f"""
    WITH {FOLD_CTES}
    SELECT fold, txn_id, role, {", ".join(f"{finite(c)} AS {c}" for c in FEATURES)}, is_fraud::INT AS label
    FROM samples"""
