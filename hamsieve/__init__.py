"""Spam classification and labelling of text messages on Apache Spark.

``functions``  column expressions: text cleaning, vector validation, scores and metrics
``operators``  DataFrame operators: encoders, sampling, the classifier, neighbours, layout, clustering
``sources``    readers and writers: CSV exports, message files, verdict text, saved models
``plans``      end-to-end batch jobs, from input paths to published outputs
``streaming``  end-to-end Structured Streaming jobs
``queries``    every job and report as a function of ``(spark, data_dir)``
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle task functions by value, so executors need NumPy and PyArrow but not this package.
# Broadcast values are pickled differently and must therefore be plain tuples and arrays.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
