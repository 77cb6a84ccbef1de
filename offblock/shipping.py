"""Serialization of user-supplied Python functions for the executors."""

import inspect
import sysconfig
from collections.abc import Callable

from pyspark import cloudpickle

_INSTALL_PATHS = tuple(
    sysconfig.get_path(path_name) for path_name in ("stdlib", "purelib", "platlib")
)


def register_pickle_by_value(*functions: Callable) -> None:
    """Register the functions' modules to be pickled by value, so their code ships with each job.

    Functions from other installed packages are pickled by reference, as is anything a function
    uses from other modules. Those dependencies must be installed on the executors.
    """
    for module in filter(None, map(inspect.getmodule, functions)):
        module_path = getattr(module, "__file__", None)
        is_internal = module.__name__.startswith(f"{__package__}.")
        if module_path and (is_internal or not module_path.startswith(_INSTALL_PATHS)):
            cloudpickle.register_pickle_by_value(module)
