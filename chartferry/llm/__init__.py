"""Text corpus preprocessing for language model training.

Text operators take a DataFrame with a ``text`` column. Most return it with additional columns:
existing columns pass through, unless an output column of the same name replaces them. The rest of
the library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
