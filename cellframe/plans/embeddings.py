"""Jobs on embedding vectors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, posexplode

from cellframe.functions.numeric import compare
from cellframe.sources.tables import read_table


def scaled_threshold_profile(
    spark: SparkSession,
    tables_dir: str,
    *,
    factor: float = 10.0,
    threshold: float = 3.0
) -> DataFrame:
    """Compute the count, min and max of scaled components above a threshold, by label and dimension.

    Use this to identify the dimensions with high values for each label.
    """
    embeddings = read_table(spark, tables_dir, "embeddings")
    return (
        embeddings.select("label", posexplode("embedding").alias("j", "v"))
        .withColumn("v", col("v").cast("double") * factor)
        .where(compare(col("v"), ">", threshold))
        .groupBy("label", col("j").cast("bigint").alias("j"))
        .agg(count("*").alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi"))
    )
