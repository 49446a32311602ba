"""Articles as plain JSON records (UTF-8, non-ASCII characters unescaped)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def article_records(articles: DataFrame) -> DataFrame:
    """article_id, record: a JSON object with keys id, title, link, date, text, category.

    Null values are written as JSON null (ignoreNullFields=false); Spark's JSON
    writer leaves non-ASCII characters as themselves and escapes quotes,
    backslashes and control characters.
    """
    rec = F.struct(
        F.col("article_id").cast("bigint").alias("id"),
        "title",
        "link",
        "date",
        "text",
        "category",
    )
    return articles.select(
        F.col("article_id").cast("bigint"), F.to_json(rec, {"ignoreNullFields": "false"}).alias("record")
    )
