"""orderlens: order-management analytics on Spark.

Every analysis is a function from DataFrames to a DataFrame built from Spark's
built-in expressions, so Catalyst can prune columns, push filters into the
Parquet scan and pick join strategies at run time.

Layout:
    sources    declared table schemas, loaders, and the two extract clean-ups
               every analysis shares (current order headers, distinct lines)
    functions  column expressions: the net revenue measure, day gaps, text forms
    operators  distributed building blocks: exact global positions, ranks,
               tiles, running sums and quantiles; market-basket counting
    plans      the analyses themselves, grouped by business area
    streaming  incremental versions of the ingest and revenue jobs
    jobs       ready-to-run entry points of the form job(spark, base_dir)
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
