"""statemood: geographic sentiment of social-media posts on Apache Spark.

Posts about tracked subjects are ingested incrementally from landed scraper
output, deduplicated, geocoded to US states, normalised and scored with TF-IDF
features and boosted trees, then published as per-subject score streams.
Everything is expressed with DataFrames, Spark ML and Structured Streaming.
"""

__version__ = "0.1.0"
