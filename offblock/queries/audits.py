"""Data quality queries for the input tables."""

from pyspark.sql import DataFrame, SparkSession

from offblock.plans import audits, intake
from offblock.sources.tables import load_table
from offblock.sources.undeclared_files import UndeclaredFiles


def flight_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report accepted, skipped and rejected lines per raw file, with rejection reasons."""
    return intake.file_audit(load_table(spark, data_dir, "flight_lines"))


def stray_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List values that cause a numeric column to be inferred as string, with file and line."""
    files = UndeclaredFiles.of(load_table(spark, data_dir, "flight_lines"))
    return files.strays(files.infer_types())


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rows removed by each cleaning rule and the missing inputs left to impute."""
    return audits.cleaning_report(load_table(spark, data_dir, "flights"))


def airport_lookup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and conflicting airport lookup entries, with the traffic they affect."""
    flights = load_table(spark, data_dir, "flights")
    return audits.airport_lookup_audit(
        flights, load_table(spark, data_dir, "airport_types")
    )


def delay_cause_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check, per carrier, whether null delay causes can safely be imputed as zero minutes."""
    return audits.delay_cause_audit(load_table(spark, data_dir, "flights"))


def repeated_flight_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate departures and how many test rows have a duplicate in the training set."""
    return audits.duplicate_flight_audit(load_table(spark, data_dir, "flights"))


def input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift of newly reported flights from the data used to fit lookups and scaling."""
    flights = load_table(spark, data_dir, "flights")
    return audits.input_drift(flights, load_table(spark, data_dir, "flight_reports"))
