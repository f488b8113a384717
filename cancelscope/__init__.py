"""cancelscope: hotel booking cancellation-risk analytics on Apache Spark.

The package profiles booking tables and audits them for label leakage,
enriches bookings with weather, prepares features on a time-based split,
trains and evaluates classifiers, explains each score, ranks bookings by
risk and value, segments guests, prices discount offers and weighs offer
policies by revenue and overbooking risk.  Every step is a DataFrame
transformation, so Spark plans, partitions and shuffles the work.

Layout:

* ``sources``   fixed-schema readers, writers, shared storage, model store
* ``functions`` reusable Column expressions (dates, rounding, pricing rules)
* ``operators`` DataFrame -> DataFrame building blocks, one module per area
* ``plans``     end-to-end jobs that read tables from a folder and run them
* ``streaming`` Structured Streaming jobs for incoming requests and scores
"""

__version__ = "0.1.0"
