"""Reference SQL (DuckDB dialect) for the score evaluation jobs."""

_GRID = " UNION ALL ".join(
    f"SELECT {i} AS threshold_index, CAST({i} AS DOUBLE) * ((0.95 - 0.05) / 49) + 0.05 "
    f"AS threshold" for i in range(50))

SCORED_CTE = """
WITH scored AS (
    SELECT s.model, s.PolicyNumber, CAST(c.FraudFound_P AS INTEGER) AS label, s.score
    FROM vehicle_scores s JOIN vehicle_claims c ON s.PolicyNumber = c.PolicyNumber
    WHERE s.score IS NOT NULL AND NOT isnan(s.score)
)"""

PROVIDER_SCORED_CTE = """
WITH scored AS (
    SELECT s.model, s.Provider,
           CASE WHEN l.PotentialFraud = 'Yes' THEN 1 ELSE 0 END AS label, s.score
    FROM provider_scores s JOIN provider_labels l ON s.Provider = l.Provider
    WHERE s.score IS NOT NULL AND NOT isnan(s.score)
)"""

_COUNTS = """
    CAST(count_if(label = 0 AND score < {t}) AS BIGINT) AS tn,
    CAST(count_if(label = 0 AND score >= {t}) AS BIGINT) AS fp,
    CAST(count_if(label = 1 AND score < {t}) AS BIGINT) AS fn,
    CAST(count_if(label = 1 AND score >= {t}) AS BIGINT) AS tp"""

SCORE_CONFUSION_MATRIX_SQL = f"""{SCORED_CTE}
SELECT model, {_COUNTS.format(t='0.5')} FROM scored GROUP BY model
"""


def _fb(beta2: float, tp: str = "tp", fp: str = "fp", fn: str = "fn") -> str:
    return (f"coalesce((1 + {beta2}) * {tp} / nullif((1 + {beta2}) * {tp} + {beta2} * {fn} "
            f"+ {fp}, 0), 0.0)")


_METRICS = f"""
    coalesce((tp + tn) / nullif(tp + tn + fp + fn, 0), 0.0) AS accuracy,
    coalesce(tp / nullif(tp + fn, 0), 0.0) AS recall,
    coalesce(tp / nullif(tp + fp, 0), 0.0) AS precision,
    {_fb(1.0)} AS f1, {_fb(4.0)} AS f2"""

SCORE_CLASSIFICATION_METRICS_SQL = f"""{SCORED_CTE},
cm AS (SELECT model, {_COUNTS.format(t='0.5')} FROM scored GROUP BY model)
SELECT model, {_METRICS} FROM cm
"""

_SWEEP = f"""
grid AS ({_GRID}),
sweep AS (
    SELECT model, CAST(threshold_index AS INTEGER) AS threshold_index, threshold,
        CAST(count_if(label = 1 AND score >= threshold) AS BIGINT) AS tp,
        CAST(count_if(label = 0 AND score >= threshold) AS BIGINT) AS fp,
        CAST(count_if(label = 1 AND score < threshold) AS BIGINT) AS fn
    FROM scored, grid GROUP BY model, threshold_index, threshold
)"""

F2_THRESHOLD_SWEEP_SQL = f"""{SCORED_CTE}, {_SWEEP}
SELECT model, threshold_index, threshold, tp, fp, fn, {_fb(4.0)} AS f2 FROM sweep
"""


def _best(beta2: float, name: str, cte: str = SCORED_CTE) -> str:
    return f"""{cte}, {_SWEEP},
scored_sweep AS (SELECT *, {_fb(beta2)} AS {name} FROM sweep)
SELECT model, threshold_index, threshold, {name} FROM (
    SELECT *, row_number() OVER (PARTITION BY model ORDER BY {name} DESC, threshold) AS r
    FROM scored_sweep) WHERE r = 1
"""


BEST_F2_THRESHOLD_SQL = _best(4.0, "f2")
BEST_F1_THRESHOLD_SQL = _best(1.0, "f1")

_DISTINCT = """
d AS (
    SELECT model, score, count_if(label = 1) AS pos, count_if(label = 0) AS neg
    FROM scored GROUP BY model, score
),
r AS (
    SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
        sum(pos) OVER (PARTITION BY model) AS P, sum(neg) OVER (PARTITION BY model) AS N,
        row_number() OVER w AS rk,
        lead(pos) OVER (PARTITION BY model ORDER BY score DESC) AS next_pos,
        lead(neg) OVER (PARTITION BY model ORDER BY score DESC) AS next_neg
    FROM d
    WINDOW w AS (PARTITION BY model ORDER BY score DESC
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)"""

SCORE_ROC_AUC_SQL = f"""{SCORED_CTE}, {_DISTINCT}
SELECT model, sum(pos * (N - fp + neg / 2.0)) / nullif(max(P) * max(N), 0) AS auc
FROM r GROUP BY model
"""

SCORE_ROC_CURVE_SQL = f"""{SCORED_CTE}, {_DISTINCT},
kept AS (
    SELECT * FROM r WHERE NOT (next_neg IS NOT NULL AND next_neg = neg AND next_pos = pos)
)
SELECT model, 0 AS point, CAST(NULL AS DOUBLE) AS threshold,
       CASE WHEN count_if(label = 0) > 0 THEN 0.0 END AS fpr,
       CASE WHEN count_if(label = 1) > 0 THEN 0.0 END AS tpr
FROM scored GROUP BY model
UNION ALL
SELECT model, CAST(row_number() OVER (PARTITION BY model ORDER BY score DESC) AS INTEGER),
       score, fp / nullif(N, 0), tp / nullif(P, 0)
FROM kept
"""

ROC_CURVE_AREA_SQL = f"""
WITH curve AS ({SCORE_ROC_CURVE_SQL})
SELECT model, sum((nf - fpr) * (nt + tpr) / 2.0) AS area FROM (
    SELECT model, fpr, tpr, lead(fpr) OVER w AS nf, lead(tpr) OVER w AS nt
    FROM curve WINDOW w AS (PARTITION BY model ORDER BY point))
GROUP BY model
"""

SCORE_PR_CURVE_SQL = f"""{SCORED_CTE}, {_DISTINCT}
SELECT model, 0 AS point, CAST(NULL AS DOUBLE) AS threshold, 0.0 AS recall, 1.0 AS precision,
       count_if(label = 1) / count(*) AS base_rate
FROM scored GROUP BY model
UNION ALL
SELECT model, CAST(rk AS INTEGER), score, tp / nullif(P, 0), tp / (tp + fp), P / (P + N)
FROM r
"""

SCORE_AVERAGE_PRECISION_SQL = f"""{SCORED_CTE}, {_DISTINCT}
SELECT model, sum(pos * tp / (tp + fp)) / nullif(max(P), 0) AS average_precision
FROM r GROUP BY model
"""

RECALL_PRIORITY_THRESHOLD_SQL = f"""{SCORED_CTE}, {_DISTINCT},
c AS (
    SELECT model, score AS threshold, tp / P AS recall, tp / (tp + fp) AS precision,
           {_fb(4.0, 'tp', 'fp', '(P - tp)')} AS f2
    FROM r WHERE P > 0 AND tp / P >= 0.91
)
SELECT model, threshold, recall, precision, f2 FROM (
    SELECT *, row_number() OVER (PARTITION BY model ORDER BY precision DESC, threshold DESC)
        AS k FROM c) WHERE k = 1
"""

SCORE_ENSEMBLE_SQL = """
WITH s AS (
    SELECT PolicyNumber, model, CASE WHEN NOT isnan(score) THEN score END AS score
    FROM vehicle_scores
),
g AS (SELECT model, min(score) AS lo, max(score) AS hi FROM s GROUP BY model)
SELECT PolicyNumber,
       avg(CASE WHEN score IS NULL THEN NULL WHEN hi = lo THEN 0.0
                ELSE (score - lo) / (hi - lo) END) AS ensemble,
       CAST(count(score) AS INTEGER) AS models_used
FROM s JOIN g USING (model) GROUP BY PolicyNumber
"""

CONTAMINATION_FLAGS_SQL = """
WITH s AS (
    SELECT PolicyNumber, score FROM vehicle_scores
    WHERE model = 'isolation_forest' AND score IS NOT NULL AND NOT isnan(score)
),
c AS (SELECT quantile_cont(score, 0.94) AS cut FROM s)
SELECT PolicyNumber, score, cut, CASE WHEN score > cut THEN 1 ELSE 0 END AS flag FROM s, c
"""

def _rank_metrics(cte: str, dataset: str) -> str:
    return f"""{cte}, {_DISTINCT}
SELECT '{dataset}' AS dataset, model, CAST(max(P) + max(N) AS BIGINT) AS rows,
       CAST(max(P) AS BIGINT) AS positives, max(P) / (max(P) + max(N)) AS base_rate,
       sum(pos * (N - fp + neg / 2.0)) / nullif(max(P) * max(N), 0) AS auc,
       sum(pos * tp / (tp + fp)) / nullif(max(P), 0) AS average_precision
FROM r GROUP BY model
"""


MODEL_COMPARISON_SQL = (f"SELECT * FROM ({_rank_metrics(SCORED_CTE, 'vehicle')}) UNION ALL "
                        f"SELECT * FROM ({_rank_metrics(PROVIDER_SCORED_CTE, 'healthcare')})")

PROVIDER_MODEL_REPORT_SQL = f"""{PROVIDER_SCORED_CTE}, {_SWEEP},
best AS (
    SELECT model, threshold FROM (
        SELECT *, row_number() OVER (PARTITION BY model ORDER BY {_fb(4.0)} DESC, threshold)
            AS k FROM sweep) WHERE k = 1
),
cm AS (
    SELECT b.model, b.threshold,
        CAST(count_if(label = 0 AND score < b.threshold) AS BIGINT) AS tn,
        CAST(count_if(label = 0 AND score >= b.threshold) AS BIGINT) AS fp,
        CAST(count_if(label = 1 AND score < b.threshold) AS BIGINT) AS fn,
        CAST(count_if(label = 1 AND score >= b.threshold) AS BIGINT) AS tp
    FROM scored JOIN best b USING (model) GROUP BY b.model, b.threshold
), {_DISTINCT.lstrip()},
auc AS (SELECT model, sum(pos * (N - fp + neg / 2.0)) / nullif(max(P) * max(N), 0) AS auc
        FROM r GROUP BY model)
SELECT model, threshold, tn, fp, fn, tp, {_METRICS}, auc
FROM cm JOIN auc USING (model)
"""

SCORE_VALIDATION_SQL = """
SELECT s.PolicyNumber, s.model, s.score,
       CASE WHEN s.score IS NULL OR isnan(s.score) THEN 'null_score'
            WHEN s.score < 0 OR s.score > 1 THEN 'out_of_range'
            ELSE 'unknown_claim' END AS reason
FROM vehicle_scores s LEFT JOIN vehicle_claims c ON s.PolicyNumber = c.PolicyNumber
WHERE s.score IS NULL OR isnan(s.score) OR s.score < 0 OR s.score > 1 OR c.PolicyNumber IS NULL
"""
