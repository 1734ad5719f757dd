"""Run the quality checks on a data folder. Integrity rules apply to the staged export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillworks.functions.money import cast_decimals_to_double
from tillworks.quality import audit, profile, reconciliation, rules
from tillworks.sources.folder import read_records, read_shop, read_stage
from tillworks.sources.warehouse import Warehouse


def integrity_rule_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the staged export against all 27 rules to determine whether it can be loaded."""
    return rules.integrity_rule_summary(read_stage(spark, data_dir))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged rows with a null in a required column."""
    return rules.check_not_null(read_stage(spark, data_dir))


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null or duplicate primary keys in the staged tables."""
    return rules.check_primary_key(read_stage(spark, data_dir))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate emails in the staged customers."""
    return rules.check_unique(read_stage(spark, data_dir))


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged foreign key values with no matching parent row."""
    return rules.check_foreign_key(read_stage(spark, data_dir))


def check_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged reviews with a rating outside the range 1 to 5."""
    return rules.check_range(read_stage(spark, data_dir))


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, cardinality, skew and value length for every column of the staged export."""
    return profile.table_profile(read_stage(spark, data_dir))


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each of the five validated tables."""
    return profile.table_row_counts(read_shop(spark, data_dir))


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each delivered CSV column to detect schema drift."""
    return profile.csv_schema_inference(read_records(spark, data_dir))


def csv_malformed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the malformed records from all deliveries and return the quarantine table."""
    txn = Warehouse.temporary(spark).draft()
    txn.replace(
        "quarantined_records", profile.malformed_records(read_records(spark, data_dir))
    )
    return txn.publish().read("quarantined_records")


def business_invariant_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of six business invariants that no load rule enforces."""
    return audit.business_invariant_audit(read_shop(spark, data_dir))


def report_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the control totals by product, category and customer against the base tables."""
    return cast_decimals_to_double(
        reconciliation.report_reconciliation(read_shop(spark, data_dir))
    )
