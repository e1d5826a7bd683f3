"""pricelens: price analytics for electronics listings on Apache Spark.

The library reads raw listing price observations (as delivered by shop
feeds), cleans and categorizes them, derives model features, profiles the
clean table, trains and evaluates three price regressors with Spark MLlib and
scores pricing requests in batch or as a stream.

Sub-packages:

* ``functions``  Column -> Column expressions (parsing, pricing, draws, rules).
* ``sources``    Table readers, the raw CSV feed parser and the observation store.
* ``operators``  DataFrame -> DataFrame building blocks (cleaning, ordering,
                 profiling, audits, request validation).
* ``plans``      End-to-end jobs that read tables from a folder and compose the
                 operators: preparation, profiles, models, scoring, reports.
* ``streaming``  Structured Streaming jobs for cleaning, daily figures and scoring.
"""

__version__ = "0.1.0"
