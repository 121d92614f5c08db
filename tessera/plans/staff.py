"""Per-department salary ranking and payroll over ``employees``.

Departments compare exactly ('Engineering', 'engineering' and 'Engineering '
are three groups) and a null department is its own group. Ranks are dense,
highest salary first, null salaries last. They are computed over distinct
(department, salary) pairs, so a department much larger than the rest costs
one row per distinct salary in the window sort.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.ranking import dense_rank_within
from tessera.sources.tables import SCHEMAS, read_table, table_path

RANKED_COLUMNS = ["employee_id", "name", "department", "salary", "salary_rank"]


def rank_salaries(employees: DataFrame, max_rank: int | None = None) -> DataFrame:
    """Dense salary rank within each exact department text, highest first."""
    ranked = dense_rank_within(
        employees, ["department"], "salary", rank_col="salary_rank", max_rank=max_rank
    )
    return ranked.select(
        "employee_id", "name", "department", "salary", F.col("salary_rank").cast("int")
    )


def salary_dense_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every employee with the dense rank of their salary in their department."""
    return rank_salaries(read_table(spark, data_dir, "employees"))


def top_salaries_per_department(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Employees holding the ``k`` highest distinct salaries of their department."""
    return rank_salaries(read_table(spark, data_dir, "employees"), max_rank=k)


def payroll_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total salary (nulls skipped) and headcount (all rows) per department."""
    return (
        read_table(spark, data_dir, "employees")
        .groupBy("department")
        .agg(F.sum("salary").alias("total_salary"), F.count(F.lit(1)).alias("headcount"))
    )


def employee_row_schema(spark: SparkSession, data_dir: str) -> T.StructType:
    """Names and types of ``employees``' name, department and salary, from the table itself.

    Only the stored schema is read, no rows.
    """
    stored = spark.read.parquet(table_path(data_dir, "employees")).schema
    wanted = [f for f in SCHEMAS["employees"].fields if f.name in ("name", "department", "salary")]
    by_name = {f.name: f for f in stored.fields}
    return T.StructType([T.StructField(f.name, by_name[f.name].dataType, True) for f in wanted])


def inline_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: T.StructType
) -> DataFrame:
    """A table of literal rows with declared names and types; nothing is inferred.

    Every row appears as often as given, text is kept byte for byte and ``None``
    becomes null. A value that does not fit its declared type raises.
    """
    return spark.createDataFrame([tuple(r) for r in rows], schema=schema, verifySchema=True)


# Reference SQL (DuckDB) over the raw tables registered as views, used by tests.
SALARY_DENSE_RANK_SQL = """
SELECT employee_id, name, department, salary,
       CAST(dense_rank() OVER (PARTITION BY department ORDER BY salary DESC NULLS LAST) AS INTEGER)
         AS salary_rank
FROM employees
"""

TOP_SALARIES_PER_DEPARTMENT_SQL = f"SELECT * FROM ({SALARY_DENSE_RANK_SQL}) WHERE salary_rank <= 3"

PAYROLL_BY_DEPARTMENT_SQL = """
SELECT department, sum(salary) AS total_salary, count(*) AS headcount
FROM employees GROUP BY department
"""
