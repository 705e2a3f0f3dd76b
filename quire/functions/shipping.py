"""Ship Python task code with the task itself.

Pandas UDFs and partition functions defined in this package are pickled by reference unless
told otherwise, which makes every executor import ``quire``. Registering a module for pickling
by value sends its functions (and the helpers they call) inside each task, so jobs also run on
clusters where the package is only installed on the driver.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
