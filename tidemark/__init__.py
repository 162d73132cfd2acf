"""tidemark: keep the history of changing business records on Spark.

The package turns batches of full records (customers, agents, policies,
claims, ...) into analysis-ready tables that keep every version: type-2
slowly changing dimensions, insert-only facts, de-duplicated refinements,
current-version and date-interval joins, row-level change feeds, as-of
reads, and schema checks. Every operator is a function from DataFrames to
DataFrames; I/O happens only at the edges (``tidemark.sources``).

Layout:
    functions/  column expressions (change tests, strict parsing)
    operators/  generic DataFrame operators (SCD2, facts, joins, history, ...)
    sources/    readers and writers (typed batches, landing CSV, stored tables)
    plans/      the insurance pipeline and its reports, built on the operators
    streaming/  Structured Streaming versions of the loads
"""

__version__ = "0.1.0"
