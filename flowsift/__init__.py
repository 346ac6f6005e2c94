"""flowsift: a PySpark engine for network-flow intrusion detection.

It merges and cleans labelled flow exports, draws exact stratified splits, trains a multiclass
gradient-boosted tree model on Spark, turns captured frames into flow features, and scores tables
and streams, returning detections, running counts and evaluation reports as DataFrames.

Functions that run inside Spark tasks (model evaluation, histogram building) are shipped to the
executors by value, so executors only need PySpark, NumPy and PyArrow installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

__version__ = "0.1.0"
