"""Column layouts of the raw deliveries, the staged tables and the star."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    StringType,
    StructField,
    StructType,
)

# The 14 columns of a raw postings delivery, in file order.
POSTING_COLUMNS = (
    "job_link",
    "last_processed_time",
    "got_summary",
    "got_ner",
    "is_being_worked",
    "job_title",
    "company",
    "job_location",
    "first_seen",
    "search_city",
    "search_country",
    "search_position",
    "job_level",
    "job_type",
)

# The three scraper status flags of a postings row.
FLAG_COLUMNS = ("got_summary", "got_ner", "is_being_worked")

# Raw columns renamed on staging, and the ones staging drops.
POSTING_RENAMES = {
    "last_processed_time": "last_processed_date",
    "job_location": "default_job_location",
    "search_city": "city",
    "search_country": "country",
    "search_position": "search_title",
}
POSTING_DROPS = ("got_ner", "is_being_worked", "job_level", "job_type")

# Every raw column kept as text, the form in which deliveries are landed.
RAW_POSTINGS_TEXT = StructType([StructField(c, StringType()) for c in POSTING_COLUMNS])
RAW_SKILLS_TEXT = StructType(
    [StructField("job_link", StringType()), StructField("job_skills", StringType())]
)
RAW_SUMMARIES_TEXT = StructType(
    [StructField("job_link", StringType()), StructField("job_summary", StringType())]
)

# The log of later looks at postings' pages.
RAW_CHECKS = StructType([StructField(c, StringType()) for c in ("job_link", "checked_on", "page_state")])

STAGED_JOBS = StructType(
    [
        StructField("job_link", StringType()),
        StructField("last_processed_date", DateType()),
        StructField("got_summary", BooleanType()),
        StructField("job_title", StringType()),
        StructField("company", StringType()),
        StructField("default_job_location", StringType()),
        StructField("first_seen", DateType()),
        StructField("city", StringType()),
        StructField("country", StringType()),
        StructField("search_title", StringType()),
    ]
)
STAGED_JOB_COLUMNS = tuple(f.name for f in STAGED_JOBS.fields)

FACT_COLUMNS = ("job_link", "job_title", "company", "search_title", "location_id", "date_id")
LOCATION_KEY = ("default_job_location", "city", "country")
