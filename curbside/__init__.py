"""curbside: Spark jobs that profile, clean and classify parking-violation tickets.

The package is a set of DataFrame -> DataFrame functions grouped by role:

* ``sources``    -- reading ticket exports and rule tables, writing ticket tables
* ``functions``  -- Column -> Column parsers for dirty dates, clock times and codes
* ``operators``  -- generic relational building blocks (top-k, shares, dictionaries, splits)
* ``plans``      -- the ticket reports, county cleaning, models and data-quality jobs
* ``streaming``  -- Structured Streaming ingest and running counts
* ``jobs``       -- one ``(spark, tables_dir)`` entry point per published query
"""

__version__ = "0.1.0"
