"""DuckDB SQL for the profiling jobs."""

from cardtrail.plans.settings import CATEGORIES, FEATURES, IDS
from cardtrail.plans.shared_sql import NUMERIC_COLUMNS, finite, unpivot_features


def _categorical_profile(column: str) -> str:
    top_value_sql = f"""
        FROM (SELECT {column}::VARCHAR AS v, count(*) AS n FROM card_txns WHERE {column} IS NOT NULL GROUP BY v)
        ORDER BY n DESC, v LIMIT 1"""
    return f"""
        SELECT '{column}' AS column_name, 'categorical' AS kind, count(*) AS row_count, count({column}) AS value_count,
               count(DISTINCT {column}) AS distinct_count,
               count(*) FILTER (coalesce({column}::VARCHAR, '') = '') AS missing_count,
               (SELECT v {top_value_sql}) AS top_value, (SELECT n {top_value_sql}) AS top_count
        FROM card_txns"""


def _numeric_profile(column: str) -> str:
    return f"""
        SELECT '{column}' AS column_name, 'numeric' AS kind, count(*) AS row_count, count(x) AS value_count,
               count(DISTINCT exact) FILTER (x IS NOT NULL) AS distinct_count, count(*) - count(x) AS missing_count,
               avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_value, quantile_cont(x, 0.25) AS q25,
               quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS max_value
        FROM (SELECT {column} AS exact, {finite(column)} AS x FROM card_txns)"""


def histogram(source_sql: str, scale: int) -> str:
    """Build a 30-bin histogram query.

    ``source_sql`` must return ``amount``, ``above`` and the integer ``v`` in units of ``1 / scale``.
    """
    return f"""
        WITH cells AS ({source_sql}),
        bounds AS (
            SELECT min(v) - if(min(v) = max(v), {scale // 2}, 0) AS lo,
                   max(v) + if(min(v) = max(v), {scale // 2}, 0) AS hi
            FROM cells HAVING count(v) > 0),
        binned AS (SELECT *, least(30 * (v - lo) // (hi - lo), 29) AS bin FROM cells, bounds),
        bins AS (
            SELECT bin, (lo + bin * (hi - lo) / 30) / {scale} AS lower_edge,
                   (lo + (bin + 1) * (hi - lo) / 30) / {scale} AS upper_edge
            FROM bounds, range(30) b(bin))
        SELECT bin::INT AS bin, lower_edge, upper_edge, count(v) AS txn_count, coalesce(sum(amount), 0) AS total_amount,
               coalesce(bool_or(above), false) AS overflow
        FROM bins LEFT JOIN binned USING (bin) GROUP BY bin, lower_edge, upper_edge"""


def _capped_amounts(cap: str) -> str:
    return f"""
        SELECT (least(transaction_amount, {cap})::DECIMAL(30, 2) * 100)::HUGEINT AS v, transaction_amount AS amount,
               transaction_amount > {cap} AS above
        FROM card_txns WHERE transaction_amount IS NOT NULL"""


_CATEGORICAL_PROFILES = " UNION ALL ".join(
    map(_categorical_profile, (*CATEGORIES, "merchant_name", "memo", "is_fraud"))
)
_NUMERIC_PROFILES = " UNION ALL ".join(map(_numeric_profile, (*IDS, *NUMERIC_COLUMNS)))

DESCRIBE_DATASET = f"({_CATEGORICAL_PROFILES}) UNION ALL BY NAME ({_NUMERIC_PROFILES})"

PROFILE_CATEGORICAL = f"SELECT * EXCLUDE (kind) FROM ({_CATEGORICAL_PROFILES})"

PROFILE_NUMERIC = f"SELECT * EXCLUDE (kind) FROM ({_NUMERIC_PROFILES})"

AMOUNT_HISTOGRAM = f"SELECT * EXCLUDE (total_amount, overflow) FROM ({histogram(_capped_amounts('NULL'), 100)})"

CAPPED_HISTOGRAM_TOTALS = histogram(_capped_amounts("500"), 100)

HISTOGRAMS_BY_LABEL = f"""
    WITH cells AS (SELECT * FROM ({unpivot_features("card_txns", FEATURES, "is_fraud")}) WHERE x IS NOT NULL),
    bounds AS (
        SELECT feature, min(x) - if(min(x) = max(x), 0.5, 0) AS lo, max(x) + if(min(x) = max(x), 0.5, 0) AS hi
        FROM cells GROUP BY feature),
    binned AS (
        SELECT feature, x, is_fraud, least(floor((30 * (x - lo)) / (hi - lo)), 29)::BIGINT AS bin
        FROM cells JOIN bounds USING (feature))
    SELECT feature, bin::INT AS bin, lo + bin * (hi - lo) / 30 AS lower_edge,
           lo + (bin + 1) * (hi - lo) / 30 AS upper_edge, count(x) FILTER (is_fraud) AS fraud_count,
           count(x) FILTER (NOT is_fraud) AS honest_count, count(x) FILTER (is_fraud IS NULL) AS unlabelled_count
    FROM (SELECT * FROM bounds, range(30) b(bin)) LEFT JOIN binned USING (feature, bin) GROUP BY feature, bin, lo, hi"""

DENSITY_CURVE = """
    WITH cells AS (
        SELECT least(transaction_amount, 500)::DOUBLE AS v FROM card_txns WHERE transaction_amount IS NOT NULL),
    shape AS (SELECT count(*) AS n, min(v) AS lo, max(v) AS hi, stddev_samp(v) * pow(n, -0.2) AS h FROM cells),
    points AS (SELECT *, lo + point * (hi - lo) / 199 AS amount FROM shape, range(200) p(point) WHERE hi > lo)
    SELECT point::INT AS point, amount, avg(exp(-pow((amount - v) / h, 2) / 2)) / (h * sqrt(2 * pi())) AS density,
           density * n * (hi - lo) / 30 AS scaled_count
    FROM points, cells GROUP BY point, amount, n, lo, hi, h"""

FRAUD_RATE_BY_CALENDAR = " UNION ALL ".join(
    f"""
    SELECT '{unit}' AS calendar_unit, ({expr})::INT AS unit_value, count(*) AS txn_count,
           coalesce(sum(transaction_amount), 0) AS total_amount, count(is_fraud) AS labelled_count,
           count(*) FILTER (is_fraud) AS fraud_count, fraud_count / nullif(labelled_count, 0) AS fraud_rate
    FROM (SELECT *, transaction_date_time AS t FROM card_txns) WHERE t IS NOT NULL GROUP BY unit_value"""
    for unit, expr in {
        "year": "year(t)",
        "month": "month(t)",
        "day": "day(t)",
        "weekday": "isodow(t) - 1",
    }.items()
)
