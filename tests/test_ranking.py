"""Full rankings keep every row, also once the data fills many partitions."""

from pyspark.sql import functions as F

from servicegrid.operators.ranking import ranked


def test_every_row_is_ranked_once_and_in_order(spark):
    rows = spark.range(300_000).select(
        F.concat(F.lit("INC-"), "id").alias("incident_id"),
        (F.xxhash64("id") % 1000).alias("opened"),
        F.repeat(F.lit("text "), 20).alias("title"),
        F.sha2(F.col("id").cast("string"), 256).alias("notes"),
    )
    out = ranked(rows, [F.col("opened").desc(), F.col("incident_id").asc()]).cache()
    assert out.count() == 300_000
    assert out.agg(F.countDistinct("rank"), F.min("rank"), F.max("rank")).first()[:] == (300_000, 1, 300_000)
    following = out.alias("a").join(out.alias("b"), F.expr("b.rank = a.rank + 1"))
    wrong = F.expr("a.opened < b.opened or (a.opened = b.opened and a.incident_id > b.incident_id)")
    assert following.where(wrong).count() == 0
