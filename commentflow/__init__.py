"""commentflow: a Spark-native pipeline for labelled comment data.

The package turns landed comment files, versioned lake tables and a change
stream into tokenized staging tables, cleans them into a typed production
table behind data-quality checks, prepares and evaluates a binary toxicity
classifier, and evaluates node-metric alert rules.  Every job is a lazy
DataFrame plan (or a Structured Streaming query) that Spark distributes;
Python runs on executors only where a step needs it (WordPiece matching,
model arithmetic).

Sub-packages:

* ``functions``  column expressions (array text codecs, JSON kinds, ids, labels)
* ``sources``    readers for landed CSV drops, lake tables and their commit logs
* ``operators``  DataFrame -> DataFrame building blocks (cleaning, checks,
                 tokenizing, series and alerts, dataset preparation, metrics)
* ``plans``      end-to-end jobs that read tables and write results
* ``streaming``  Structured Streaming jobs (change stream, alerts)
"""

__version__ = "0.1.0"
