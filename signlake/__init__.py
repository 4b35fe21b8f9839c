"""signlake: Spark-native analytics for hand and body landmark data.

The package turns landmark tables and live detection streams into geometric
features, dataset profiles, trained gesture classifiers and decoded letters,
words and sentences, for many sessions at once.

Layout:

* ``sources``    readers for landmark tables, label maps, image listings, streams
* ``functions``  Column-expression builders (geometry, landmark packing, decoding)
* ``operators``  DataFrame -> DataFrame transformations
* ``plans``      end-to-end jobs that read tables by name from a folder
* ``streaming``  Structured Streaming versions of the per-session decoders
"""

__version__ = "0.1.0"

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel whole, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
