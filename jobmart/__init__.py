"""jobmart: job-postings analytics on Apache Spark.

Raw scraper deliveries (postings, extracted skills, summaries and later
posting updates) are staged, modelled as a star schema and analysed for
skill demand by country, city, employer, title and time.  Every operator is
a lazy DataFrame function; only sinks and explicit actions run jobs.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
