"""Ranked text search over an inverted index that is stored for further queries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SEPARATORS = r"[^\p{L}\p{Nd}]+"
POSTINGS = "term string, id bigint, f bigint, tokens bigint"
SIZES = "texts bigint, average double"
# How strongly repeats and a text's length count.
REPEATS, LENGTH = 1.2, 0.75


def tokens(text: Column) -> Column:
    """Lower-cased pieces between characters that are neither letters nor digits."""
    return F.filter(F.split(F.lower(text), SEPARATORS), lambda t: t != "")


def build_index(texts: DataFrame, id_col: str, text_col: str, folder: str) -> None:
    """Writes which terms each text has how often, sorted by term so that a query reads
    only its terms, and the number and average length of the texts.

    All rows with the same id make one text; null texts add nothing.
    """
    rows = texts.select(F.col(id_col).cast("bigint").alias("id"), tokens(F.col(text_col)).alias("terms"))
    lengths = rows.groupBy("id").agg(F.sum(F.coalesce(F.size("terms"), F.lit(0))).alias("tokens"))
    lengths = lengths.withColumn("tokens", F.greatest("tokens", F.lit(0)))
    lengths.agg(F.count("*").alias("texts"), F.avg("tokens").alias("average")).write.mode("overwrite").parquet(f"{folder}/sizes")
    counts = rows.select("id", F.explode("terms").alias("term")).groupBy("term", "id").agg(F.count("*").alias("f"))
    (counts.join(lengths, "id").select("term", "id", "f", "tokens").repartitionByRange("term", "id")
     .sortWithinPartitions("term").write.mode("overwrite").parquet(f"{folder}/postings"))


def search_index(spark: SparkSession, folder: str, query: str, n: int = 10) -> DataFrame:
    """``rank, id, score`` of the ``n`` texts that fit ``query`` best. Scores that agree to nine decimals are ties; lower ids first."""
    terms = sorted({t for t in spark.createDataFrame([(query,)], "q string").select(tokens(F.col("q")).alias("t")).first().t})
    found = spark.read.schema(POSTINGS).parquet(f"{folder}/postings").where(F.col("term").isin(terms))
    texts, average = spark.read.schema(SIZES).parquet(f"{folder}/sizes").first()
    # One row per term of the query.
    rarity = F.log(1 + (texts - F.col("n") + 0.5) / (F.col("n") + 0.5))
    weights = F.broadcast(found.groupBy("term").agg(F.count("*").alias("n")).select("term", rarity.alias("weight")))
    damped = F.col("f") + REPEATS * (1 - LENGTH + LENGTH * F.col("tokens") / F.lit(average or 1.0))
    best = (found.join(weights, "term").groupBy("id").agg(F.sum(F.col("weight") * (REPEATS + 1) * F.col("f") / damped).alias("score"))
            .where("score > 0").orderBy(F.desc(F.round("score", 9)), "id").limit(n))
    return best.select(F.row_number().over(Window.orderBy(F.desc(F.round("score", 9)), "id")).alias("rank"), "id", "score")
