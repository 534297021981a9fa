"""quotematch: request-for-quote mail to ranked supplier matches, as Spark jobs.

Every public job is a plain function over DataFrames (or over a SparkSession and
paths for the scans and writes).  The layout:

* ``quotematch.functions``  column expressions (text rules, trigram similarity,
  dates, JSON validation) that stay inside the JVM.
* ``quotematch.sources``    table readers, CSV and ``.eml`` scans, the IMAP source.
* ``quotematch.operators``  table-in, table-out jobs: mail decoding, keys and
  dedup, bids, catalog maintenance, similarity matching, reports.
* ``quotematch.plans``      end-to-end batch jobs that read, write and log.
* ``quotematch.streaming``  the Structured Streaming forms of the batch jobs.
"""

__version__ = "0.1.0"
