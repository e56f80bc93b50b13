"""Employee update audits: primary key checks, upsert previews and SCD Type 2 history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.operators.history import build_scd2_history
from tripyard.operators.keyed import find_key_violations
from tripyard.operators.ordering import BLOCK_COLUMN, with_block
from tripyard.schemas import EMPLOYEE_DETAILS, EMPLOYEE_KEY
from tripyard.sinks.tables import read_table, replace_table, allocate_scratch_table_name
from tripyard.sources.dataset import read_source

_FIELDS = ["company_name", *EMPLOYEE_DETAILS]


def preview_changes(employees: DataFrame, updates: DataFrame) -> DataFrame:
    """Preview an upsert of the latest update for each serial number without writing anything.

    ``change_kind`` is ``insert``, ``update``, ``unchanged``, or ``absent`` if there is no update.
    ``name_ignored`` flags a company name change, which an upsert does not apply.
    """
    existing = employees.select(EMPLOYEE_KEY, F.struct(*_FIELDS).alias("old"))
    latest_updates = (
        updates.dropna(subset=EMPLOYEE_KEY)
        .groupBy(EMPLOYEE_KEY)
        .agg(F.max_by(F.struct(*_FIELDS), "update_id").alias("new"))
    )
    old, new = F.col("old"), F.col("new")

    def has_changed(name: str) -> Column:
        return old.isNotNull() & new.isNotNull() & ~old[name].eqNullSafe(new[name])

    changed_columns = F.concat_ws(
        ",", *(F.when(has_changed(name), name) for name in EMPLOYEE_DETAILS)
    )
    change_kind = (
        F.when(old.isNull(), "insert")
        .when(new.isNull(), "absent")
        .when(changed_columns != "", "update")
        .otherwise("unchanged")
    )
    return existing.join(latest_updates, EMPLOYEE_KEY, "full").select(
        EMPLOYEE_KEY,
        change_kind.alias("change_kind"),
        F.when(changed_columns != "", changed_columns).alias("changed_columns"),
        has_changed("company_name").alias("name_ignored"),
    )


def build_employee_history(employees: DataFrame, updates: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each employee, with validity dates for every version.

    The existing row, if any, is the first version and has a null ``valid_from``. An update creates
    a new version only if it changes ``employee_markme``, ``description`` or ``leave_days``, so
    duplicate updates add no versions.
    """
    valid_updates = with_block(updates.dropna(subset=EMPLOYEE_KEY), "update_id")
    records = employees.withColumn(BLOCK_COLUMN, F.lit(-1)).unionByName(
        valid_updates, allowMissingColumns=True
    )
    return build_scd2_history(
        records,
        EMPLOYEE_KEY,
        order_by="update_id",
        tracked=EMPLOYEE_DETAILS,
        fixed=["company_name"],
        since="delivered_on",
    )


def primary_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null and duplicate serial numbers in each day's employee updates."""
    updates = read_source(spark, data_dir, "employee_updates")
    return find_key_violations(
        updates, EMPLOYEE_KEY, within=["delivered_on"], values=_FIELDS
    )


def employee_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what an upsert of the pending employee updates would insert, update or ignore."""
    employees = read_source(spark, data_dir, "employees")
    return preview_changes(employees, read_source(spark, data_dir, "employee_updates"))


def employee_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 employee history to a scratch table and read it back."""
    employees = read_source(spark, data_dir, "employees")
    history = build_employee_history(
        employees, read_source(spark, data_dir, "employee_updates")
    )
    table_name = allocate_scratch_table_name(spark, "employee_history")
    replace_table(history, table_name)
    return read_table(spark, table_name)
