"""Credit-propensity analytics on Spark.

Turns raw marketplace exports (purchases, accounts, order lines, payments,
reviews, catalogue and zip locations) into one labelled behaviour profile per
person, derives and standardises model features, trains a small neural
classifier as a data-parallel Spark job, and scores people in batch or from a
stream of requests into a 0-1000 score and a business segment.

Sub-packages:

* ``functions`` - column expressions (date parsing, day differences, regions).
* ``sources``   - readers and writers (raw tables, profile store, fitted state).
* ``operators`` - DataFrame -> DataFrame building blocks.
* ``plans``     - whole jobs over a folder of raw tables.
* ``streaming`` - the scoring-request stream.
"""

__version__ = "0.1.0"
