"""quire: corpus analytics for party manifestos on Apache Spark.

The package turns raw manifesto text lines into pages, sentences and word
tokens, measures topics with dictionaries, finds each party's distinctive
vocabulary with TF-IDF, pools word vectors into sentence embeddings and fits
logistic classifiers on either representation.  Every step is a Spark
DataFrame transformation; nothing is collected to the driver except bounded
inputs such as rule lists, topic names or model coefficients.

Layout:

* ``quire.sources``   -- reading the input tables and text files
* ``quire.functions`` -- column expressions (cleaning, tokenising, patterns)
* ``quire.operators`` -- DataFrame-to-DataFrame building blocks
* ``quire.plans``     -- end-to-end jobs over a folder of input tables
* ``quire.streaming`` -- Structured Streaming jobs over arriving lines
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions that run inside Python tasks (pandas folds, stream state updates)
# are shipped by value, so executors need pyspark and pandas but not this
# package on their path.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
