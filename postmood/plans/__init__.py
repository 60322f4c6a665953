"""Jobs over a folder of landed tables, one function of (spark, tables_dir) each.

Every job reads the landed tables (statuses, topic_records, review_files,
tracking_config, search_requests) from ``tables_dir`` and returns a DataFrame;
streaming jobs run to completion on what has landed and return what their
sinks hold.
"""
