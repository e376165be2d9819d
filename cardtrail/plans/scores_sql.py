"""DuckDB SQL for the risk score evaluation jobs."""

from cardtrail.plans.shared_sql import CONFUSION_METRICS, FOLD_CTES, flagged

_DEFAULT_THRESHOLD_PERCENTS = "(VALUES (5), (50))"


def _scores(table: str) -> str:
    return f"""(
        SELECT *, 'network' AS scorer, network_score AS score FROM {table}
        UNION ALL SELECT *, 'issuer', issuer_score FROM {table})"""


def _decisions(table: str, threshold_percents: str) -> str:
    return f"""(
        SELECT *, (hundredths / 100)::DECIMAL(3, 2) AS threshold, {flagged("score", "hundredths / 100")} AS flagged
        FROM {_scores(table)}, {threshold_percents} t(hundredths))"""


def _fold_means(threshold_percents: str) -> str:
    return f"""
        WITH {FOLD_CTES}
        SELECT scorer, threshold, avg("precision") AS mean_precision, avg(f1) AS mean_f1
        FROM (
            SELECT scorer, threshold, {CONFUSION_METRICS} FROM {_decisions("samples", threshold_percents)}
            WHERE role = 'test' GROUP BY fold, scorer, threshold)
        GROUP BY scorer, threshold"""


THRESHOLD_SCORES = f"""
    SELECT txn_id, {flagged("network_score", "0.5")}::INT AS flag_strict,
           {flagged("network_score", "0.05")}::INT AS flag_loose
    FROM card_txns"""

PRECISION_F1 = f"""
    SELECT scorer, threshold, {CONFUSION_METRICS} FROM {_decisions("card_txns", _DEFAULT_THRESHOLD_PERCENTS)} GROUP BY scorer, threshold"""

CV_MEAN_METRICS = _fold_means(_DEFAULT_THRESHOLD_PERCENTS)

BEST_THRESHOLD_PER_SCORER = f"""
    WITH means AS ({_fold_means("range(1, 100)")}),
    rivals AS (
        SELECT *, max(score) OVER (PARTITION BY scorer, metric) AS best
        FROM (
            SELECT scorer, threshold, 'precision' AS metric, mean_precision AS score FROM means
            UNION ALL SELECT scorer, threshold, 'f1', mean_f1 FROM means))
    SELECT scorer, metric, min(threshold) AS threshold, best AS best_score
    FROM rivals WHERE score >= best - 1e-12 GROUP BY scorer, metric, best"""

SCORE_THRESHOLD_CURVE = f"""
    WITH scores AS (SELECT scorer, score, is_fraud FROM {_scores("card_txns")} WHERE is_fraud IS NOT NULL),
    steps AS (SELECT DISTINCT scorer, score AS threshold FROM scores WHERE isfinite(score))
    SELECT scorer, row_number() OVER (PARTITION BY scorer ORDER BY threshold DESC) AS step, threshold,
           count(*) AS flagged, count(*) FILTER (is_fraud) AS tp, tp / flagged AS "precision",
           2 * tp / (flagged + (SELECT count(*) FROM card_txns WHERE is_fraud)) AS f1
    FROM steps JOIN scores USING (scorer) WHERE score >= threshold AND NOT isnan(score) GROUP BY scorer, threshold"""
