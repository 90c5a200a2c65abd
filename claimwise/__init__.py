"""claimwise: Spark-native cleaning, quality checks and reports for health-insurance claims.

The library is organised by layer:

* ``functions``  - column expressions (text cleaning, parsing, ages).
* ``sources``    - reading raw tables, file exports, the typed warehouse.
* ``operators``  - DataFrame -> DataFrame building blocks (cleaners, top-with-ties,
                   exact quantiles, sketches, graph components, ...).
* ``plans``      - whole jobs: read the raw tables from a folder and return a result.
* ``streaming``  - Structured Streaming ingestion of the claims feed.
* ``models``     - Spark ML models over claims and patients.
"""

__version__ = "0.1.0"
