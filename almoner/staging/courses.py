"""The course lookup table, which maps the student feed's course codes to a program name and area."""

from pyspark.sql import DataFrame, SparkSession

from almoner.sources.files import FileSystemClient
from almoner.sources.store import TableStore
from almoner.sources.tables import empty_table, create_literal_df, read_table

COURSE_LOOKUP_TABLE = "course_lookup_raw"
COURSE_COLUMNS = {
    "course_code": "string",
    "program_name": "string",
    "program_area": "string",
}

# Sample (code, program name, area) rows for trying out a warehouse that has no lookup table yet.
SAMPLE_COURSES = (
    ("1", "Executive Leadership Fellowship", "Leadership"),
    ("2", "STEM Preparation", "STEM"),
    ("3", "Health Sciences Pathway", "Health Sciences"),
    ("4", "Communications and Media", "Arts"),
    ("5", "Environmental Studies", "STEM"),
    ("6", "Business Administration", "Business"),
    ("7", "Social Work Preparation", "Human Services"),
    ("8", "Early Childhood Education", "Education"),
    ("9", "Nursing Preparation", "Health Sciences"),
    ("10", "Marketing and Design", "Business"),
    ("11", "Public Health", "Health Sciences"),
    ("12", "College Access Foundations", "General"),
    ("13", "Veterinary Sciences", "Health Sciences"),
    ("14", "Information Technology", "STEM"),
    ("15", "Hospitality and Tourism", "Business"),
    ("16", "Journalism", "Arts"),
    ("17", "Human Services (Evening)", "Human Services"),
)


def sample_courses(spark: SparkSession) -> DataFrame:
    return create_literal_df(spark, SAMPLE_COURSES, COURSE_COLUMNS)


def read_courses(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lookup (one row per code) from a folder of Parquet tables, or return an empty DataFrame if missing."""
    if not FileSystemClient(spark, folder).exists(
        f"{folder}/{COURSE_LOOKUP_TABLE}.parquet"
    ):
        return empty_table(spark, COURSE_COLUMNS)
    return read_table(spark, folder, COURSE_LOOKUP_TABLE, COURSE_COLUMNS)


def write_courses(store: TableStore, courses_df: DataFrame) -> None:
    """Overwrite the stored lookup table, which subsequent loads use by default."""
    store.create({COURSE_LOOKUP_TABLE: COURSE_COLUMNS})
    store.publish(store.replacing(COURSE_LOOKUP_TABLE, courses_df))


def read_stored_courses(store: TableStore) -> DataFrame:
    return store.read_or_empty(COURSE_LOOKUP_TABLE, COURSE_COLUMNS)
