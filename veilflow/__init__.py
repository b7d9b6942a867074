"""veilflow: customer-data masking and click/queue stream analytics on Spark.

The library is a set of DataFrame -> DataFrame operators (``operators``),
column expressions (``functions``), readers (``sources``), writers
(``sinks``), Structured Streaming runners (``streaming``) and end-to-end
jobs (``plans``).  Every job is expressed with Spark's own functions so that
Catalyst plans it and the work runs on executors.
"""

__version__ = "0.1.0"
