"""Jobs over the ``persons`` table: grouping, filtering, SQL and sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.operators import relational as rel
from tributary.session import read_table


def _persons(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "persons")


def persons_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of persons per age; unknown age is a group of its own."""
    return rel.count_by_key(_persons(spark, data_dir), ["age"])


def adult_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons older than 21."""
    return rel.filter_rows(_persons(spark, data_dir), F.col("age") > 21).select("id", "name", "age")


def teen_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons aged 13 to 19, through SQL over the view ``people``."""
    return rel.sql_over_view(spark, _persons(spark, data_dir), "people",
                             "SELECT id, name FROM people WHERE age BETWEEN 13 AND 19")


def names_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each age, the sorted names of the persons with it (repeats kept)."""
    return rel.collect_by_key(_persons(spark, data_dir), ["age"], "name", "names")


def sample_persons(spark: SparkSession, data_dir: str, n: int = 100, seed: int = 42) -> DataFrame:
    """``n`` distinct persons drawn without replacement, repeatable per seed."""
    return rel.sample_rows(_persons(spark, data_dir), n, seed, key=["id"])


PERSONS_BY_AGE_SQL = "SELECT age, count(*) AS cnt FROM persons GROUP BY age"
ADULT_PERSONS_SQL = "SELECT id, name, age FROM persons WHERE age > 21"
TEEN_PERSONS_SQL = "SELECT id, name FROM persons WHERE age BETWEEN 13 AND 19"
NAMES_BY_AGE_SQL = """
SELECT age, coalesce(list_sort(list(name) FILTER (WHERE name IS NOT NULL)), []::VARCHAR[]) AS names
FROM persons GROUP BY age
"""
