"""What the evaluation queries return, stated in SQL (DuckDB dialect) over
``eval_logits``; tests compare the Spark jobs with these."""

_DEDUP = """
logits AS (
  SELECT DISTINCT ON (run_id, epoch, example_id) run_id, epoch, split, batch_no, example_id, labels, logit
  FROM eval_logits
)"""

_LOSS = f"""
{_DEDUP},
per_batch AS (
  SELECT run_id, epoch, split, batch_no,
         avg(greatest(logit, 0) - logit * labels + ln(1 + exp(-abs(logit)))) AS batch_loss,
         count(*) AS n
  FROM logits GROUP BY run_id, epoch, split, batch_no
),
loss AS (
  SELECT run_id, epoch, split, avg(batch_loss) AS loss, count(*) AS batches, sum(n) AS rows
  FROM per_batch GROUP BY run_id, epoch, split
)"""

# Mean of batch-mean cross-entropies per run, epoch and split.
BATCH_MEAN_LOSS_SQL = f"WITH {_LOSS} SELECT run_id, epoch, split, loss, batches, CAST(rows AS BIGINT) AS rows FROM loss"

# Sigmoid scores and predictions strictly above 0.45.
SCORES_SQL = f"""
WITH {_DEDUP}
SELECT run_id, epoch, split, example_id, labels, 1 / (1 + exp(-logit)) AS score,
       CAST(1 / (1 + exp(-logit)) > 0.45 AS INTEGER) AS prediction
FROM logits
"""

# Exact AUC by counting, for every positive, the negatives below it (ties half).
_AUC = f"""
val AS (SELECT * FROM logits WHERE split = 'val'),
pairs AS (
  SELECT p.run_id, p.epoch,
         sum((SELECT count(*) FILTER (WHERE n.logit < p.logit) + 0.5 * count(*) FILTER (WHERE n.logit = p.logit)
              FROM val n WHERE n.run_id = p.run_id AND n.epoch = p.epoch AND n.labels <> 1)) AS area
  FROM val p WHERE p.labels = 1 GROUP BY p.run_id, p.epoch
),
counts AS (
  SELECT run_id, epoch, count(*) FILTER (WHERE labels = 1) AS positives,
         count(*) FILTER (WHERE labels <> 1) AS negatives
  FROM val GROUP BY run_id, epoch
),
auc AS (
  SELECT c.run_id, c.epoch,
         CASE WHEN c.positives > 0 AND c.negatives > 0 THEN p.area / (c.positives * c.negatives) END AS auc,
         c.positives, c.negatives
  FROM counts c LEFT JOIN pairs p ON c.run_id = p.run_id AND c.epoch = p.epoch
)"""

EXACT_AUC_SQL = f"WITH {_DEDUP}, {_AUC} SELECT run_id, epoch, auc, positives, negatives FROM auc"

RUN_METRICS_SQL = f"""
WITH {_LOSS}, {_AUC}
SELECT e.run_id, e.epoch,
       max(loss) FILTER (WHERE split = 'train') AS train_loss,
       max(loss) FILTER (WHERE split = 'val') AS val_loss,
       any_value(a.auc) AS val_auc,
       CAST(coalesce(sum(rows) FILTER (WHERE split = 'train'), 0) AS BIGINT) AS n_train,
       CAST(coalesce(sum(rows) FILTER (WHERE split = 'val'), 0) AS BIGINT) AS n_val
FROM loss e LEFT JOIN auc a ON e.run_id = a.run_id AND e.epoch = a.epoch
GROUP BY e.run_id, e.epoch
"""

THRESHOLD_CURVE_SQL = """
WITH val AS (
    SELECT DISTINCT ON (run_id, epoch, example_id) run_id, epoch, split, logit + 0.0 AS logit, labels FROM eval_logits
), cuts AS (SELECT DISTINCT run_id, epoch, logit FROM val WHERE split = 'val' AND logit IS NOT NULL),
counts AS (
    SELECT c.run_id, c.epoch, c.logit,
           count(*) FILTER (WHERE v.logit > c.logit AND v.labels = 1) AS tp,
           count(*) FILTER (WHERE v.logit > c.logit AND v.labels IS DISTINCT FROM 1) AS fp,
           count(*) FILTER (WHERE v.logit <= c.logit AND v.labels = 1) AS fn,
           count(*) FILTER (WHERE v.logit <= c.logit AND v.labels IS DISTINCT FROM 1) AS tn
    FROM cuts c JOIN val v ON v.run_id = c.run_id AND v.epoch = c.epoch AND v.split = 'val'
    GROUP BY c.run_id, c.epoch, c.logit
)
SELECT run_id, epoch, logit, 1 / (1 + exp(-logit)) AS threshold, tp, fp, fn, tn,
       tp / nullif(tp + fp, 0) AS "precision", tp / nullif(tp + fn, 0) AS recall
FROM counts
"""

# Isotonic regression by its max-min formula: the greatest, over starts at or
# before a logit, of the least mean from there to an end at or after it.
CALIBRATION_SQL = """
WITH val AS (
    SELECT DISTINCT ON (run_id, epoch, example_id) run_id, epoch, split, logit + 0.0 AS logit, labels FROM eval_logits
), per_logit AS (
    SELECT run_id, epoch, logit, count(*) AS examples, count(*) FILTER (WHERE labels = 1) AS positives
    FROM val WHERE split = 'val' AND logit IS NOT NULL GROUP BY run_id, epoch, logit
), sums AS (
    SELECT *, sum(examples) OVER w AS n, sum(positives) OVER w AS p
    FROM per_logit WINDOW w AS (PARTITION BY run_id, epoch ORDER BY logit)
), least_means AS (
    SELECT a.run_id, a.epoch, a.logit AS first, b.logit,
           min((b.p - a.p + a.positives) / (b.n - a.n + a.examples)) OVER (PARTITION BY a.run_id, a.epoch, a.logit ORDER BY b.logit DESC) AS mean
    FROM sums a JOIN sums b ON a.run_id = b.run_id AND a.epoch = b.epoch AND a.logit <= b.logit
), fitted AS (SELECT run_id, epoch, logit, max(mean) AS probability FROM least_means GROUP BY run_id, epoch, logit)
SELECT run_id, epoch, logit, 1 / (1 + exp(-logit)) AS score, examples, positives, probability
FROM per_logit JOIN fitted USING (run_id, epoch, logit)
"""
