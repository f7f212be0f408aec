"""shelfrank: best-seller reports and review-text analytics on Spark.

Ranks crawled shop products per platform and category, enriches them with
related hot sellers, first-listed times and comment provinces, stores the
report in files or relational tables, and prepares review text for topic
models and near-duplicate detection. Everything runs as Spark DataFrame,
SQL, MLlib and Structured Streaming jobs.
"""

__version__ = "0.1.0"
