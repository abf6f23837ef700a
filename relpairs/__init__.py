"""relpairs: query-passage relevance classification as Spark jobs.

The library turns raw queries, passages and graded relevance judgments into a
labelled pair dataset with reproducible negative sampling, builds hashed TF-IDF
features, trains and tunes linear classifiers with ``pyspark.ml``, and produces
evaluation, scaling and data-quality tables.  Every operator takes and returns
DataFrames; the library never creates or stops a session.
"""

__version__ = "0.1.0"
