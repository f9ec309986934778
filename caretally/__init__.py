"""Spark-native analytics for weekly hospital capacity reports.

The package turns landed CSV extracts of weekly hospital reports into a raw
report table, cleans it (tolerant typing, dropping sparse columns, replacing
the ``-999999`` suppression sentinel with a median) and derives the summary
tables of a capacity dashboard.  Every transformation is a DataFrame
function, so Catalyst plans the whole job and the work is partitioned across
the cluster.

Layout:

* ``functions``  column expressions (typing rules, calendar keys, text keys)
* ``sources``    table readers, the CSV extract parser and the table store
* ``operators``  reusable DataFrame operators (cleaning statistics, medians,
                 running totals, latest-version selection, graph components)
* ``plans``      the named jobs: cleaning, summaries, audits, trends, flows
* ``streaming``  Structured Streaming versions of the incremental jobs
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
