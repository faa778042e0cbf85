"""Inputs shared by the passenger jobs, and reference SQL building blocks.

The SQL constants in the job modules state, in DuckDB's dialect over views
named after the tables, what each job returns; the tests compare the Spark
jobs with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keelson.operators.records import current_passengers, current_records
from keelson.sources import tables


def current_manifest_records(spark: SparkSession, root: str, *keep: str) -> DataFrame:
    """Current manifest records with the named columns (all when none named)."""
    return current_records(tables.manifest(spark, root), keep=list(keep) or None)


def current_boarding_records(spark: SparkSession, root: str, *keep: str) -> DataFrame:
    return current_records(tables.boarding(spark, root), keep=list(keep) or None)


def current_passenger_records(spark: SparkSession, root: str, *keep: str) -> DataFrame:
    return current_passengers(
        tables.manifest(spark, root), tables.boarding(spark, root), list(keep) or None
    )


# Current records of each passenger table, as DuckDB common table expressions.
CURRENT_MANIFEST_CTE = """cur AS (
  SELECT * FROM manifest
  QUALIFY row_number() OVER (
    PARTITION BY passenger_id ORDER BY recorded_at DESC, source_file DESC, line_no DESC) = 1
)"""

CURRENT_BOARDING_CTE = """curb AS (
  SELECT * FROM boarding
  QUALIFY row_number() OVER (
    PARTITION BY passenger_id ORDER BY recorded_at DESC, source_file DESC, line_no DESC) = 1
)"""

CURRENT_BOTH_CTE = (
    CURRENT_MANIFEST_CTE
    + ",\n"
    + CURRENT_BOARDING_CTE
    + """,
pax AS (
  SELECT passenger_id, pclass, name, sex, age, sibsp, parch, ticket, fare, cabin, embarked,
         survived, true AS labelled FROM cur
  UNION ALL
  SELECT passenger_id, pclass, name, sex, age, sibsp, parch, ticket, fare, cabin, embarked,
         CAST(NULL AS INTEGER) AS survived, false AS labelled FROM curb
)"""
)

# Raw and consolidated title, and title code, in DuckDB.
RAW_TITLE_EXPR = r"regexp_extract(name, '([A-Za-z]+)\.', 1)"
CONSOLIDATED_TITLE_EXPR = f"""CASE
    WHEN {RAW_TITLE_EXPR} IN ('Capt', 'Col', 'Countess', 'Dr', 'Jonkheer', 'Major', 'Lady', 'Rev', 'Sir')
      THEN 'BigPotato'
    WHEN {RAW_TITLE_EXPR} IN ('Mlle', 'Ms', 'Dona') THEN 'Miss'
    WHEN {RAW_TITLE_EXPR} = 'Mme' THEN 'Mrs'
    WHEN {RAW_TITLE_EXPR} = 'Don' THEN 'Mr'
    ELSE {RAW_TITLE_EXPR} END"""
TITLE_CODE_EXPR = f"""CASE {CONSOLIDATED_TITLE_EXPR}
    WHEN 'BigPotato' THEN 1 WHEN 'Master' THEN 2 WHEN 'Miss' THEN 3
    WHEN 'Mrs' THEN 4 WHEN 'Mr' THEN 5 ELSE 0 END"""
