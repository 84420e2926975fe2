"""DuckDB reference queries used to test the exactly reproducible parts of the credit jobs."""

USABLE_APPLICANTS_SQL = """
SELECT * FROM credit_applications
WHERE dataset IN ('train', 'test') AND sex IN ('male', 'female') AND age IS NOT NULL AND married IS NOT NULL
  AND isfinite(salary) AND successfully_credit_completed IS NOT NULL AND isfinite(credit_completed_amount)
  AND active_credits IS NOT NULL AND isfinite(active_credits_amount)
"""

USABLE_FOR_AMOUNT_SQL = f"{USABLE_APPLICANTS_SQL} AND isfinite(credit_amount)"

USABLE_FOR_SCORING_SQL = f"{USABLE_FOR_AMOUNT_SQL} AND is_credit_closed IN (0, 1)"

CREDIT_FEATURES_SQL = f"""
WITH usable AS ({USABLE_FOR_SCORING_SQL}),
codes AS (
    SELECT sex, row_number() OVER (ORDER BY count(*) DESC, sex) - 1 AS code
    FROM usable WHERE dataset = 'train' GROUP BY sex
)
SELECT client_id, dataset,
       [age, code, married::INTEGER, salary, successfully_credit_completed, credit_completed_amount,
        active_credits, active_credits_amount, credit_amount]::DOUBLE[] AS features,
       is_credit_closed AS label
FROM usable JOIN codes USING (sex)
"""

# Expects a ``scored`` table of ``is_credit_closed, credit_amount, probability``; uses brute-force pairwise joins.
APPROVAL_CUTOFFS_SQL = """
SELECT cutoff::INTEGER AS cutoff, (SELECT count(*) FROM scored) AS applicants, count(probability) AS approved,
       count(*) FILTER (is_credit_closed = 0) AS defaults, ifnull(sum(credit_amount), 0) AS approved_amount,
       ifnull(sum(credit_amount) FILTER (is_credit_closed = 0), 0) AS default_amount,
       defaults / nullif(approved, 0) AS default_rate,
       (SELECT avg((sign(repaid.probability - unpaid.probability) + 1) / 2) FROM scored repaid, scored unpaid
        WHERE repaid.is_credit_closed = 1 AND unpaid.is_credit_closed = 0) AS auc
FROM range(101) cutoffs(cutoff) LEFT JOIN scored ON probability >= cutoff / 100 GROUP BY cutoff
"""
