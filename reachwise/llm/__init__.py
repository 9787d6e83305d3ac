"""Text preprocessing operators for LLM training. The rest of the library does not depend on them.

Unless documented otherwise, operators treat null text as empty, return one output row per input
row, and overwrite any input column that has the same name as an output column.
"""

import sys

from pyspark import cloudpickle

# Pickle this subpackage by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
