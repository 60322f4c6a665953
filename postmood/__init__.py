"""postmood: sentiment of short social posts on Apache Spark.

Statuses arrive from a live feed (landed files) or as JSON posts on a message
topic.  They are validated, flattened to a nine-field post record, tagged with
the tracked keyword they mention, filtered by language, scored by a multinomial
Naive Bayes text classifier trained with Spark ML, and delivered to per-batch
JSON directories, search-index bulk documents and summary tables.

Everything is a DataFrame -> DataFrame function so the same logic serves batch
backfills and Structured Streaming micro-batches.
"""

__version__ = "0.1.0"
