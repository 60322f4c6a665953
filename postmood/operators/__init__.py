"""DataFrame -> DataFrame operators: records, search, classifier, summaries, audits."""
