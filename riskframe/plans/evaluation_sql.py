"""DuckDB SQL for evaluating the stored model scores."""

from riskframe.plans.shared_sql import half_even_ratio

_CATEGORIES = "name_contract_type, code_gender, name_education_type, organization_type"
_MODELS = "(VALUES ('champion'), ('challenger')) models(model)"

MODEL_SCORES = f"""(
    SELECT * FROM (
        SELECT target, study_fold, if(study_fold IS NULL, 'test', 'train') AS split, {_CATEGORIES},
            champion_pd AS champion, challenger_pd AS challenger
        FROM prior_scores JOIN application_train USING (sk_id_curr)
    ) UNPIVOT (score FOR model IN (champion, challenger)) WHERE NOT isnan(score)
)"""


def _auc_sql(scores: str, group_by: str) -> str:
    """Build a query that computes AUC with the rank-sum formula, using the mean rank for tied scores."""
    return f"""
    SELECT {group_by}, count(*) FILTER (target = 1) AS positives, count(*) FILTER (target = 0) AS negatives,
        (sum(mean_rank * target) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
    FROM (
        SELECT *, rank() OVER (PARTITION BY {group_by} ORDER BY score)
            + (count(*) OVER (PARTITION BY {group_by}, score) - 1) / 2 AS mean_rank
        FROM {scores}
    ) GROUP BY {group_by}
    """


_ROC_POINTS = f"""(
    SELECT model, study_fold, score AS threshold,
        sum(neg) OVER falling / sum(neg) OVER whole AS fpr, sum(pos) OVER falling / sum(pos) OVER whole AS tpr
    FROM (
        SELECT model, study_fold, score, sum(target) AS pos, sum(1 - target) AS neg
        FROM {MODEL_SCORES} GROUP BY ALL
    )
    WINDOW whole AS (PARTITION BY model, study_fold),
        falling AS (PARTITION BY model, study_fold ORDER BY score DESC)
    QUALIFY sum(pos) OVER whole > 0 AND sum(neg) OVER whole > 0
        AND (row_number() OVER falling = 1 OR [pos, neg] IS DISTINCT FROM lead([pos, neg]) OVER falling)
)"""

ROC_CURVE = f"""
WITH test AS (SELECT * FROM {_ROC_POINTS} WHERE study_fold IS NULL)
SELECT model, row_number() OVER (PARTITION BY model ORDER BY threshold DESC) AS point, threshold, fpr, tpr
FROM test UNION ALL SELECT DISTINCT model, 0, NULL, 0, 0 FROM test
"""

AUC_BY_SPLIT = _auc_sql(MODEL_SCORES, "model, split")

AUC_BY_CATEGORY = _auc_sql(
    f"{MODEL_SCORES} UNPIVOT INCLUDE NULLS (level FOR variable IN ({_CATEGORIES}))",
    "model, variable, level",
)

FOLD_THRESHOLDS = f"""
SELECT *, sqrt(fpr * fpr + (1 - tpr) * (1 - tpr)) AS distance FROM {_ROC_POINTS} WHERE study_fold IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY model, study_fold ORDER BY round(distance, 12), threshold DESC) = 1
"""

MEAN_THRESHOLDS = f"""
SELECT model, count(f.threshold)::INT AS folds, round(avg(f.threshold), 12) AS threshold,
    min(f.threshold) AS min_threshold, max(f.threshold) AS max_threshold
FROM {_MODELS} LEFT JOIN ({FOLD_THRESHOLDS}) f USING (model) GROUP BY model
"""

OPERATING_POINTS = f"""
SELECT model, c.threshold AS cv_threshold, p.threshold, fpr, tpr
FROM {_ROC_POINTS} p JOIN ({MEAN_THRESHOLDS}) c USING (model) WHERE study_fold IS NULL AND folds > 0
QUALIFY row_number() OVER (
    PARTITION BY model ORDER BY round(abs(p.threshold - c.threshold), 12), p.threshold DESC) = 1
"""

PREDICTIONS = f"""
SELECT sk_id_curr, target AS actual, champion_pd AS predicted_probability,
    if(champion_pd >= (SELECT threshold FROM ({MEAN_THRESHOLDS}) WHERE model = 'champion'), 1, 0)
        AS predicted_class,
    if(study_fold IS NULL, 'test', 'train') AS split
FROM application_train JOIN prior_scores USING (sk_id_curr) WHERE NOT isnan(champion_pd)
"""

CONFUSION_MATRIX = f"""
SELECT model, actual, predicted, count(score) AS row_count
FROM (SELECT model, unnest([0, 0, 1, 1]) AS actual, unnest([0, 1, 0, 1]) AS predicted FROM {_MODELS})
LEFT JOIN (
    SELECT model, score, target AS actual, if(score >= threshold, 1, 0) AS predicted
    FROM {MODEL_SCORES} JOIN ({MEAN_THRESHOLDS}) USING (model) WHERE split = 'test'
) USING (model, actual, predicted)
GROUP BY ALL
"""

# Keep per-class precision, recall and F1 as integer fractions, so rounding ties are resolved exactly.
_CLASS_METRICS = f"""(
    SELECT model, class, support, hits, unnest(['precision', 'recall', 'f1']) AS metric,
        unnest([hits, hits, 2 * hits]) AS part,
        greatest(unnest([called, support, called + support]), 1) AS whole
    FROM (
        SELECT model, class, sum(row_count) FILTER (actual = class) AS support,
            sum(row_count) FILTER (predicted = class) AS called,
            sum(row_count) FILTER (actual = class AND predicted = class) AS hits
        FROM (SELECT *, unnest([0, 1]) AS class FROM ({CONFUSION_MATRIX})) GROUP BY model, class
    )
)"""

CLASSIFICATION_REPORT = f"""
WITH classes AS {_CLASS_METRICS},
paired AS (
    SELECT model, metric, a.part * b.whole AS x, b.part * a.whole AS y, a.whole * b.whole AS common,
        a.support AS repaid, b.support AS defaulted, repaid + defaulted AS n, a.hits + b.hits AS correct
    FROM classes a JOIN classes b USING (model, metric) WHERE a.class = 0 AND b.class = 1
),
lines AS (
    SELECT model, ['No Default', 'Default'][class + 1] AS label, metric, part, whole, support FROM classes
    UNION ALL SELECT model, 'macro avg', metric, x + y, 2 * common, n FROM paired
    UNION ALL SELECT model, 'weighted avg', metric, repaid * x + defaulted * y, n * common, n FROM paired
    UNION ALL SELECT model, 'accuracy', metric, correct, n, n FROM paired WHERE metric = 'f1'
)
SELECT model, label, max(value) FILTER (metric = 'precision') AS precision_score,
    max(value) FILTER (metric = 'recall') AS recall_score, max(value) FILTER (metric = 'f1') AS f1_score,
    max(support)::BIGINT AS support
FROM (SELECT *, coalesce({half_even_ratio("part", "whole", 3)}, 0) AS value FROM lines) GROUP BY model, label
"""

MODEL_COMPARISON = f"""
WITH classes AS {_CLASS_METRICS}
SELECT metric, max(value) FILTER (model = 'champion') AS champion,
    max(value) FILTER (model = 'challenger') AS challenger, champion - challenger AS difference
FROM (
    SELECT model, upper(metric[1]) || metric[2:] || ' - Default' AS metric, part / whole AS value
    FROM classes WHERE class = 1
    UNION ALL SELECT model, 'Accuracy', sum(hits) / greatest(sum(support), 1) FROM classes GROUP BY model
    UNION ALL SELECT model, 'AUC', auc
    FROM {_MODELS} LEFT JOIN (SELECT * FROM ({AUC_BY_SPLIT}) WHERE split = 'test') USING (model)
) GROUP BY metric
"""
