"""Jobs over bulk loads of employee records (table ``staff_entries``).

The record key is (department, lastname, years_with_company), compared byte for
byte.  Later loads of a key replace earlier ones: per key the row with the
greatest ``loaded_at`` survives, ties going to the greatest employee_id and
then the greatest salary (NULL lowest).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import relational
from ..sources import catalog, delimited
from ..session import work_database
from ..sources.tables import read_table

STAFF_COLUMNS = ["employee_id", "department", "firstname", "lastname", "gender", "years_with_company",
                 "hiredate", "jobtitle", "salary", "managerid", "loaded_at"]
STAFF_TYPES = ("employee_id bigint, department string, firstname string, lastname string, gender string, "
               "years_with_company int, hiredate date, jobtitle string, salary int, managerid bigint, loaded_at timestamp")
KEY = ["department", "lastname", "years_with_company"]
# Newest load first, then the greatest employee id, then the greatest salary;
# the remaining columns only make the choice deterministic for full ties.
VERSION_ORDER = ["loaded_at", "employee_id", "salary", "firstname", "gender", "hiredate", "jobtitle", "managerid"]


def entries(spark: SparkSession, root: str) -> DataFrame:
    """Staff records with the input columns selected by header name."""
    return read_table(spark, root, "staff_entries").select(*STAFF_COLUMNS)


EMPLOYEE_UPSERT_SQL = """
SELECT employee_id, department, firstname, lastname, gender, years_with_company, hiredate, jobtitle, salary,
       managerid, loaded_at
FROM (SELECT *, row_number() OVER (PARTITION BY department, lastname, years_with_company
                                   ORDER BY loaded_at DESC, employee_id DESC, salary DESC NULLS LAST,
                                            firstname DESC NULLS LAST, gender DESC NULLS LAST,
                                            hiredate DESC NULLS LAST, jobtitle DESC NULLS LAST,
                                            managerid DESC NULLS LAST) AS rn
      FROM staff_entries) WHERE rn = 1
"""


def employee_upsert(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Load the records into a keyed table partitioned by department.

    ``table`` defaults to a fresh name, so each call builds its own table; pass
    an existing name to merge another load into it.
    """
    table = table or f"`{work_database(spark)}`.`staff_{uuid.uuid4().hex[:10]}`"
    stored = catalog.upsert_by_key(spark, table, entries(spark, root), KEY,
                                    [F.col(c) for c in VERSION_ORDER], ["department"])
    return stored.select(*STAFF_COLUMNS)


DEPARTMENT_SLICE_SQL = f"""
WITH k AS ({EMPLOYEE_UPSERT_SQL})
SELECT CAST(row_number() OVER (ORDER BY lastname::BLOB DESC, years_with_company DESC) AS INTEGER) AS pos,
       employee_id, lastname, years_with_company
FROM k WHERE department = 'Engineering'
"""


def department_slice(spark: SparkSession, root: str, department: str = "Engineering") -> DataFrame:
    """One department's employees, last name then years descending, numbered.

    The department filter reaches the keyed table's partition folder (partition
    pruning), and positions are assigned without funnelling rows into one task.
    """
    keyed = employee_upsert(spark, root)
    rows = keyed.where(F.col("department") == department)
    order = [F.col("lastname").desc(), F.col("years_with_company").desc()]
    numbered = relational.with_positions(rows, order)
    return numbered.select(F.col("pos").cast("int").alias("pos"), "employee_id", "lastname", "years_with_company")


DEPARTMENT_TITLES_SQL = "SELECT DISTINCT department, jobtitle FROM staff_entries"


def department_titles(spark: SparkSession, root: str) -> DataFrame:
    return relational.distinct_rows(entries(spark, root), ["department", "jobtitle"])


def import_staff_csv(spark: SparkSession, source: str, table: str | None = None) -> DataFrame:
    """Load employee records from CSV text whose header has spaced column names into a typed table.

    Spaces in the names become underscores, and values that don't fit their
    column's type NULL.  ``table`` defaults to a fresh name.
    """
    table = table or f"`{work_database(spark)}`.`staff_import_{uuid.uuid4().hex[:10]}`"
    records = relational.rename_columns(delimited.read_csv(spark, source, multi_line=True))
    types = dict(field.split(" ") for field in STAFF_TYPES.split(", "))
    catalog.create_table(spark, table, STAFF_TYPES)
    catalog.insert_rows(relational.cast_columns(records, types).select(*types), table)
    return spark.table(table)


EMPLOYEE_HISTORY_SQL = """
WITH l AS (SELECT * FROM staff_entries QUALIFY row_number() OVER (
             PARTITION BY department, lastname, years_with_company, loaded_at
             ORDER BY employee_id DESC, salary DESC NULLS LAST, jobtitle DESC) = 1),
c AS (SELECT *, row_number() OVER k = 1 OR employee_id <> lag(employee_id) OVER k OR jobtitle <> lag(jobtitle) OVER k
             OR salary IS DISTINCT FROM lag(salary) OVER k AS changed
      FROM l WINDOW k AS (PARTITION BY department, lastname, years_with_company ORDER BY loaded_at))
SELECT department, lastname, years_with_company, loaded_at AS valid_from,
       lead(loaded_at) OVER (PARTITION BY department, lastname, years_with_company ORDER BY loaded_at) AS valid_to,
       employee_id, jobtitle, salary
FROM c WHERE changed
"""


def employee_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each key's record, with the loads that began and ended it."""
    held = ["employee_id", "jobtitle", "salary"]
    entries = read_table(spark, root, "staff_entries").select(*KEY, *held, "loaded_at")
    # NULL is the lowest value of a struct's field, as it should be for salaries.
    loads = entries.groupBy(*KEY, "loaded_at").agg(F.max(F.struct("employee_id", "salary", "jobtitle")).alias("now"))
    in_order = Window.partitionBy(*KEY).orderBy("loaded_at")
    versions = loads.withColumn("before", F.lag("now").over(in_order)).where(~F.col("now").eqNullSafe(F.col("before")))
    return versions.select(*KEY, F.col("loaded_at").alias("valid_from"), F.lead("loaded_at").over(in_order).alias("valid_to"),
                           *[F.col(f"now.{c}").alias(c) for c in held])
