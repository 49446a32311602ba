"""Store-table constraints checked over landed data: keys, not-null, references."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _repeated_key_rows(df: DataFrame, key: str) -> DataFrame:
    per_key = df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).alias("violations"))


def _null_rows(df: DataFrame, col: str) -> DataFrame:
    return df.agg(F.count_if(F.col(col).isNull()).alias("violations"))


def _tag(df: DataFrame, table: str, check: str) -> DataFrame:
    return df.select(
        F.lit(table).alias("table_name"), F.lit(check).alias("check_name"), F.col("violations").cast("bigint")
    )


def constraint_audit(articles: DataFrame, summaries: DataFrame) -> DataFrame:
    """Seven rows (table_name, check_name, violations); 0 means the constraint holds.

    `articles` has key `id`; `summaries` has `article_id` and `summary`.
    """
    ref = summaries.filter(F.col("article_id").isNotNull()).join(
        articles.select(F.col("id").alias("article_id")), "article_id", "left_anti"
    )
    checks = [
        _tag(_repeated_key_rows(articles, "id"), "articles", "key_repeated"),
        _tag(_null_rows(articles, "title"), "articles", "title_null"),
        _tag(_null_rows(articles, "text"), "articles", "text_null"),
        _tag(_repeated_key_rows(summaries, "article_id"), "summaries", "key_repeated"),
        _tag(_null_rows(summaries, "summary"), "summaries", "summary_null"),
        _tag(_null_rows(summaries, "article_id"), "summaries", "key_null"),
        _tag(ref.agg(F.count(F.lit(1)).alias("violations")), "summaries", "reference_missing"),
    ]
    return reduce(DataFrame.unionByName, checks)
