"""Ship Python helpers used inside Spark tasks together with the task.

Functions that run in Python workers (pandas UDFs, ``mapInPandas``
callbacks) are normally pickled by module reference, which requires the
package to be installed on every executor.  Registering their module for
pickling by value sends the small helpers with each task instead, so jobs
also run where the package is only on the driver's path.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_with_tasks(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
