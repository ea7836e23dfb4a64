"""Statistics over benchmark timings: pairing, summaries, comparison, stalls, percentiles.

Input is a long table ``measurements(run_id, variant, operation, seconds)``; failed runs
have NULL ``seconds`` and are dropped.  Two variants are compared per operation, the first
being the baseline.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.numbering import exact_medians, number_rows

BASELINE = "relational"
CANDIDATE = "document"


def paired_runs(measurements: DataFrame, baseline: str = BASELINE,
                candidate: str = CANDIDATE) -> DataFrame:
    """Successful runs of the two variants, for operations measured under both."""
    runs = (measurements.where(F.col("seconds").isNotNull()
                               & F.col("variant").isin(baseline, candidate))
            .select("run_id", "variant", "operation", "seconds"))
    both = (runs.groupBy("operation")
            .agg(F.max((F.col("variant") == baseline).cast("int")).alias("_b"),
                 F.max((F.col("variant") == candidate).cast("int")).alias("_c"))
            .where((F.col("_b") == 1) & (F.col("_c") == 1))
            .select("operation"))
    return runs.join(both, "operation", "left_semi").select(
        "run_id", "variant", "operation", "seconds")


MEASURE_PAIRED_SQL = """
WITH r AS (SELECT * FROM measurements
           WHERE seconds IS NOT NULL AND variant IN ('relational', 'document'))
SELECT run_id, variant, operation, seconds FROM r
WHERE operation IN (SELECT operation FROM r GROUP BY operation
                    HAVING COUNT(DISTINCT variant) = 2)
"""


def measure_summary(measurements: DataFrame, baseline: str = BASELINE,
                    candidate: str = CANDIDATE) -> DataFrame:
    """Mean, exact median, sample deviation (0 for one run), min and max per variant
    and paired operation."""
    runs = paired_runs(measurements, baseline, candidate)
    keys = ["variant", "operation"]
    moments = runs.groupBy(*keys).agg(
        F.avg("seconds").alias("mean"),
        F.coalesce(F.stddev_samp("seconds"), F.lit(0.0)).alias("std_dev"),
        F.min("seconds").alias("min"),
        F.max("seconds").alias("max"))
    medians = exact_medians(runs, "seconds", keys)
    return (moments.join(medians, keys)
            .select("variant", "operation", "mean", "median", "std_dev", "min", "max")
            .orderBy("operation", "variant"))


MEASURE_SUMMARY_SQL = """
WITH r AS (SELECT * FROM measurements
           WHERE seconds IS NOT NULL AND variant IN ('relational', 'document')),
p AS (SELECT * FROM r WHERE operation IN (
        SELECT operation FROM r GROUP BY operation HAVING COUNT(DISTINCT variant) = 2))
SELECT variant, operation, AVG(seconds) AS mean, MEDIAN(seconds) AS median,
       COALESCE(STDDEV_SAMP(seconds), 0) AS std_dev, MIN(seconds) AS min, MAX(seconds) AS max
FROM p GROUP BY variant, operation
"""


def measure_compare(measurements: DataFrame, baseline: str = BASELINE,
                    candidate: str = CANDIDATE) -> DataFrame:
    """Per operation: (candidate mean - baseline mean) / baseline mean x 100.

    ``faster`` names the baseline when the difference is positive, otherwise the
    candidate (so a tie names the candidate).  A zero baseline mean gives NULL
    percentages and names the candidate.
    """
    runs = paired_runs(measurements, baseline, candidate)
    means = (runs.groupBy("operation")
             .agg(F.avg(F.when(F.col("variant") == baseline, F.col("seconds"))).alias("_b"),
                  F.avg(F.when(F.col("variant") == candidate, F.col("seconds"))).alias("_c")))
    diff = F.try_divide(F.col("_c") - F.col("_b"), F.col("_b")) * F.lit(100.0)
    return (means.withColumn("diff_percent", diff)
            .select("operation", "diff_percent",
                    F.abs("diff_percent").alias("abs_diff_percent"),
                    F.when(F.col("diff_percent") > 0, F.lit(baseline))
                     .otherwise(F.lit(candidate)).alias("faster"))
            .orderBy("operation"))


MEASURE_COMPARE_SQL = """
WITH r AS (SELECT * FROM measurements
           WHERE seconds IS NOT NULL AND variant IN ('relational', 'document')),
p AS (SELECT * FROM r WHERE operation IN (
        SELECT operation FROM r GROUP BY operation HAVING COUNT(DISTINCT variant) = 2)),
m AS (SELECT operation,
             AVG(seconds) FILTER (WHERE variant = 'relational') AS b,
             AVG(seconds) FILTER (WHERE variant = 'document') AS c
      FROM p GROUP BY operation),
d AS (SELECT operation, CASE WHEN b = 0 THEN NULL ELSE (c - b) / b * 100 END AS diff_percent
      FROM m)
SELECT operation, diff_percent, ABS(diff_percent) AS abs_diff_percent,
       CASE WHEN diff_percent > 0 THEN 'relational' ELSE 'document' END AS faster
FROM d
"""


def measure_outliers(measurements: DataFrame, factor: float = 5.0) -> DataFrame:
    """Runs slower than ``factor`` times the exact median of their variant and operation.

    A zero median flags every positive run, with a NULL ratio.
    """
    keys = ["variant", "operation"]
    runs = measurements.where(F.col("seconds").isNotNull()).select(
        "run_id", "variant", "operation", "seconds")
    medians = exact_medians(runs, "seconds", keys, output="group_median")
    return (runs.join(medians, keys)
            .where(F.col("seconds") > F.lit(float(factor)) * F.col("group_median"))
            .select("run_id", "variant", "operation", "seconds", "group_median",
                    F.try_divide(F.col("seconds"), F.col("group_median")).alias("ratio"))
            .orderBy("run_id"))


MEASURE_OUTLIERS_SQL = """
WITH r AS (SELECT * FROM measurements WHERE seconds IS NOT NULL),
m AS (SELECT variant, operation, MEDIAN(seconds) AS group_median
      FROM r GROUP BY variant, operation)
SELECT r.run_id, r.variant, r.operation, r.seconds, m.group_median,
       CASE WHEN m.group_median = 0 THEN NULL ELSE r.seconds / m.group_median END AS ratio
FROM r JOIN m USING (variant, operation)
WHERE r.seconds > 5 * m.group_median
"""


def approx_measure_quantiles(measurements: DataFrame, accuracy: int = 10000) -> DataFrame:
    """p50, p90 and p99 of run times per variant and operation, from mergeable sketches.

    ``percentile_approx`` keeps a bounded quantile summary per group that is combined map
    side, so hot groups cost no more memory than cold ones.  Each value is an observed
    run time whose rank is within ``runs / accuracy`` of the exact rank.
    """
    runs = measurements.where(F.col("seconds").isNotNull())
    q = F.percentile_approx("seconds", [0.5, 0.9, 0.99], accuracy)
    return (runs.groupBy("variant", "operation")
            .agg(F.count(F.lit(1)).alias("runs"), q.alias("_q"))
            .select("variant", "operation", "runs",
                    F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99"))
            .orderBy("variant", "operation"))


def measure_significance(measurements: DataFrame, baseline: str = BASELINE,
                         candidate: str = CANDIDATE) -> DataFrame:
    """Whether one variant is really faster, by the rank-sum test of Mann and Whitney.

    ``candidate_faster`` is the share of all (baseline run, candidate run) pairs in which the
    candidate took less time, ties counting half.  ``faster`` names a variant if the difference
    is significant at the 5% level.  Only the order of the times matters, so stalls do not.
    The pairs are counted from ranks; runs of one operation spread over many tasks.
    """
    runs = paired_runs(measurements.where(~F.isnan("seconds")), baseline, candidate)
    ranked = number_rows(runs, ["seconds", "run_id"], ["operation"], output="_rank")
    is_candidate = F.col("variant") == candidate
    ties = ranked.groupBy("operation", "seconds").agg(
        F.count_if(~is_candidate).alias("_b"), F.count_if(is_candidate).alias("_c"),
        (F.min("_rank") + F.max("_rank")).alias("_twice_rank"))
    b, c = F.col("baseline_runs"), F.col("candidate_runs")
    exact = lambda n: n.cast("decimal(19,0)")
    # Pairs that the candidate wins less those that it loses; a decimal, as counts multiply.
    lead = (exact(b) * exact(c) + exact(c) * exact(c + 1) - F.col("_ranks")).cast("double")
    edge = lead / (b.cast("double") * c.cast("double") * 2)
    return (ties.groupBy("operation")
            .agg(F.sum("_b").alias("baseline_runs"), F.sum("_c").alias("candidate_runs"),
                 F.sum(exact(F.col("_c")) * exact(F.col("_twice_rank"))).alias("_ranks"))
            .withColumn("z", edge * F.sqrt(b.cast("double") * c * 12 / (b + c + 1)))
            .select("operation", "baseline_runs", "candidate_runs", (edge + 0.5).alias("candidate_faster"), "z",
                    F.when(F.col("z") > 1.96, candidate).when(F.col("z") < -1.96, baseline).alias("faster")))


MEASURE_SIGNIFICANCE_SQL = """
WITH r AS (SELECT operation, variant, seconds FROM measurements
           WHERE seconds IS NOT NULL AND NOT ISNAN(seconds)),
n AS (SELECT operation, COUNT(*) FILTER (variant = 'relational') AS b,
             COUNT(*) FILTER (variant = 'document') AS c FROM r GROUP BY operation),
s AS (SELECT x.operation, AVG(CASE WHEN y.seconds < x.seconds THEN 1 WHEN y.seconds = x.seconds THEN 0.5
                              ELSE 0 END) AS share
      FROM r x JOIN r y ON x.operation = y.operation
      WHERE x.variant = 'relational' AND y.variant = 'document' GROUP BY x.operation),
z AS (SELECT operation, b, c, share, (share - 0.5) * SQRT(12.0 * b * c / (b + c + 1)) AS z
      FROM n JOIN s USING (operation))
SELECT operation, b AS baseline_runs, c AS candidate_runs, share AS candidate_faster, z,
       CASE WHEN z > 1.96 THEN 'document' WHEN z < -1.96 THEN 'relational' END AS faster
FROM z
"""
