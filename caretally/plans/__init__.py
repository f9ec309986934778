"""Named jobs: cleaning, summaries, audits, trends, resubmissions and flows.

Each job is a function ``(spark, data_dir) -> DataFrame`` built from the
``DataFrame -> DataFrame`` transformations defined beside it.
"""
