"""farelake: Spark jobs over scraped round-trip air fares.

The package turns stored result pages and delimited leg files into typed
tables of flight legs and round trips, reports the cheapest routes and how
prices move with airline, purchase time and booking lead time, backfills
history from observed price statistics, and trains, evaluates and applies
per-route price models and clusters.

Layout:
    functions/  column expressions shared by every job (times, dates, draws)
    sources/    readers and writers for tables, delimited files and pages
    operators/  DataFrame-in, DataFrame-out building blocks
    ml/         feature coding, per-route forests, k-means and trend fits
    streaming/  incremental versions of the ingest and report jobs
    plans/      named jobs over a folder of input tables
"""

__version__ = "0.1.0"
