"""Football injury-risk analytics on Apache Spark.

The package turns raw injury spells and player profiles into a typed spell table, one feature row
per player with a 0-99 risk score, MLlib tier classifiers, a ledger of predictions and their
outcomes, and the watch-list reports built on top of them.

Layout:

* ``functions`` - column expressions (date and count parsing, keyword rules, rounding, ordering).
* ``operators`` - ``DataFrame -> DataFrame`` building blocks.
* ``sources``   - table readers and writers: Parquet tables, CSV, the JSON ledger, stored pages.
* ``plans``     - jobs that read tables from a folder, compose operators and write stage outputs.
* ``streaming`` - Structured Streaming versions of the cleaning and ledger jobs.
"""

from sidelined.settings import DEFAULT_SETTINGS, Settings

__all__ = ["DEFAULT_SETTINGS", "Settings"]
