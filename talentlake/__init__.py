"""talentlake: a Spark-native pipeline for job-market data.

Stored job-board pages become landing CSV, bronze, silver and gold layers:
postings are extracted from HTML on the executors, Portuguese free text is
cleaned with built-in column expressions, data roles are kept, and every
posting is enriched with its skills, its work mode and market measures.

Subpackages:
    functions  Column -> Column rules (accent folding, dates, contracts, ...)
    operators  DataFrame -> DataFrame operators (cleaning, extraction, metrics)
    sources    tables, CSV and Parquet layers
    plans      composed builds (silver, gold, daily refresh, incremental)
    streaming  Structured Streaming jobs over arriving pages and postings
    jobs       runnable reports, each a function of (spark, table folder)
"""

__version__ = "0.1.0"
