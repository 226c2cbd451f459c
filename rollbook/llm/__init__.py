"""Text corpus preparation for language model training: filtering, deduplication, scoring and mixing."""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that this package only needs to be installed on the driver.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
