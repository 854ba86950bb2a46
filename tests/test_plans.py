"""Shapes of the physical plans the jobs rely on for scale."""

from pyspark.sql import functions as F

from wordloom.operators import collocations as C
from wordloom.operators import ngrams as G
from wordloom.plans import collocations as Q
from wordloom.plans import reviews as RQ


def plan_text(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_collocation_plan(spark, sf0001):
    plan = plan_text(Q.extract_collocations(spark, sf0001))
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert "BroadcastHashJoin" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_review_plan_has_no_python_and_no_shuffle_join(spark, sf0001):
    plan = plan_text(RQ.analyze_reviews(spark, sf0001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "MapInPandas" not in plan
    assert "SortMergeJoin" not in plan
    assert "CartesianProduct" not in plan


def test_rows_of_a_very_frequent_word_are_split(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2"}
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        word = F.concat(F.lit("w"), F.col("id").cast("string"))
        counts = spark.range(0, 200_000, 1, 8).select(
            F.lit(1990).alias("decade"), F.when(F.col("id") % 2 == 0, "often").otherwise(word).alias("w1"),
            word.alias("w2"), F.lit(2).cast("bigint").alias("c12"))
        joined = C.attach_word_counts(counts, G.positional_word_counts(counts))
        assert len(joined.collect()) == 200_000  # the final plan is known once it has run
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
