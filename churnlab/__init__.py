"""churnlab: labelled-table analytics on Spark, with subscriber retention as the worked example.

The package cleans and profiles raw customer exports, encodes features, trains and tunes
binary classifiers as Spark ML stages, scores batches and streams, explains scores with
Shapley values, and tracks model quality over time.  Every step is a DataFrame operator or
an ML stage, so the work is planned by Catalyst and spread over the cluster.

Layout
------
sources     reading the raw tables and writing processed ones
functions   column expressions shared by many operators (names, codes, domains, JSON)
operators   DataFrame -> DataFrame building blocks (cleaning, profiling, evaluation, ...)
models      Spark ML estimators and the model store
plans       whole jobs and named reports built from the operators
streaming   Structured Streaming jobs over scoring requests
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
