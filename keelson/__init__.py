"""keelson: passenger-survival analytics on Spark.

Profiling, cleaning, feature preparation, ensemble training, out-of-fold
stacking and evaluation for a labelled passenger table, written as DataFrame
operators that run unchanged from a laptop to a cluster.

Layout:
    sources/    table readers with fixed schemas, landed-CSV parsing, storage
    functions/  column expressions shared by the operators
    operators/  stateless DataFrame-to-DataFrame operators
    models/     learners fitted on Spark-aggregated sufficient statistics
    plans/      the passenger recipe and the named jobs built from operators
    streaming/  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
