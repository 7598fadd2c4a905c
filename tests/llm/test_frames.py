from pyspark.sql import functions as F

from riskframe.llm.frames import row_key


def test_row_keys_do_not_collide_for_distinct_texts_with_null_ids(spark):
    docs = spark.range(500_000).selectExpr(
        "bigint(NULL) AS doc_id", "md5(string(id)) AS text"
    )
    # The dataset is large enough to produce dozens of collisions with a 32-bit hash.
    assert docs.select(F.hash("text")).distinct().count() < 500_000
    assert docs.select(row_key("doc_id", "text")).distinct().count() == 500_000
