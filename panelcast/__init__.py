"""panelcast: panel feature engineering and grouped regression forecasting on Spark.

The library turns raw crop-survey and climate landings into entity-by-period
feature panels and fits, diagnoses and backtests least-squares models for any
number of groups at once.  Every step is a function from DataFrame to
DataFrame, so Catalyst sees one plan from the parquet scan to the result.

Subpackages:

* ``functions``  - column expressions (number parsing, key normalisation, units)
* ``sources``    - readers for landed tables and their quarantines, and sinks
* ``operators``  - reusable relational building blocks (roll-ups, shortfall,
                   grouped least squares, univariate ranking)
* ``plans``      - the end-to-end jobs, one function per published table
* ``streaming``  - incremental maintenance of the cleaned tables
"""

__version__ = "0.1.0"
