"""DuckDB SQL for the imputation, scaling and encoding jobs."""

from cardtrail.plans.settings import CATEGORIES, FEATURES
from cardtrail.plans.shared_sql import (
    FOLD_CTES,
    NUMERIC_COLUMNS,
    CANDIDATE_FEATURES,
    finite,
    unpivot_features,
)

_FITTED = f"""
    {FOLD_CTES},
    training AS (SELECT * FROM ({unpivot_features("samples", NUMERIC_COLUMNS, "fold, role")}) WHERE role = 'train'),
    medians AS (SELECT fold, feature, quantile_cont(x, 0.5) AS median FROM training GROUP BY ALL),
    fitted AS (
        SELECT fold, feature, count(*) AS train_rows, count(*) - count(x) AS missing_count, median,
               quantile_cont(coalesce(x, median), 0.25) AS q25, quantile_cont(coalesce(x, median), 0.75) AS q75,
               if(q75 = q25, 1, q75 - q25) AS scale, median IS NULL AS dropped
        FROM training JOIN medians USING (fold, feature) GROUP BY fold, feature, median),
    prepared AS (
        SELECT txn_id, feature, if(dropped, NULL, coalesce(x, median)) AS filled, (filled - median) / scale AS scaled
        FROM ({unpivot_features("card_txns", CANDIDATE_FEATURES, "txn_id")}) JOIN fitted USING (feature) WHERE fold = 2)"""

_TERMS = """
    list_concat([1.0::DOUBLE], xs, flatten(list_transform(xs, lambda a, i: list_transform(xs[i:], lambda b: a * b))))"""


def _pivot_features(value: str) -> str:
    columns = ", ".join(
        f"max({value}) FILTER (feature = '{name}') AS {name}"
        for name in CANDIDATE_FEATURES
    )
    return f"WITH {_FITTED} SELECT txn_id, {columns} FROM prepared GROUP BY txn_id"


def _unpivot_categories(table: str, passthrough_cols: str) -> str:
    return " UNION ".join(
        f"SELECT {passthrough_cols} {position} AS place, '{name}' AS column_name, {name}::VARCHAR AS category FROM {table}"
        for position, name in enumerate(CATEGORIES)
    )


IMPUTE_MEDIAN = _pivot_features("filled")

ROBUST_SCALE = _pivot_features("scaled")

POLYNOMIAL_FEATURES = f"""
    SELECT txn_id, {_TERMS} AS terms FROM (SELECT txn_id, [{", ".join(map(finite, FEATURES))}] AS xs FROM card_txns)"""

PREPROCESS_NUMERIC = f"""
    WITH {_FITTED}
    SELECT txn_id, role, {_TERMS} AS terms
    FROM (
        SELECT txn_id, coalesce(list(scaled ORDER BY list_position({list(CANDIDATE_FEATURES)}, feature))
                                FILTER (scaled IS NOT NULL), []) AS xs
        FROM prepared GROUP BY txn_id)
    JOIN samples USING (txn_id) WHERE fold = 2"""

FOLD_PREPROCESS_STATS = f"WITH {_FITTED} SELECT * FROM fitted"

ONE_HOT_FIT = f"""
    SELECT (row_number() OVER (ORDER BY place, category NULLS LAST) - 1)::INT AS slot, column_name, category
    FROM ({_unpivot_categories("card_txns", "")})"""

ONE_HOT_APPLY = f"""
    WITH vocabulary AS (SELECT list(v ORDER BY slot) AS entries FROM ({ONE_HOT_FIT}) v)
    SELECT message_id, txn_id, list_transform(entries, lambda entry: (entry.category IS NOT DISTINCT FROM
               CASE entry.column_name {" ".join(f"WHEN '{c}' THEN {c}::VARCHAR" for c in CATEGORIES)} END)::DOUBLE
           ) AS indicators
    FROM txn_feed, vocabulary"""

ENCODE_MERCHANT_NAMES = """
    WITH vocabulary AS (
        SELECT merchant_name AS category, (row_number() OVER (ORDER BY merchant_name NULLS LAST) - 1)::INT AS slot
        FROM card_txns GROUP BY merchant_name)
    SELECT message_id, txn_id, slot FROM txn_feed LEFT JOIN vocabulary ON merchant_name IS NOT DISTINCT FROM category"""

ONE_HOT_UNKNOWN_VALUES = f"""
    SELECT column_name, category, count(*) AS message_count, min(message_id) AS first_message_id
    FROM ({_unpivot_categories("txn_feed", "message_id,")}) f
    WHERE NOT EXISTS (
        SELECT 1 FROM ({ONE_HOT_FIT}) v
        WHERE v.column_name = f.column_name AND v.category IS NOT DISTINCT FROM f.category)
    GROUP BY ALL"""
