"""Sending the same code to the tasks of many short jobs."""

import pickle
from collections.abc import Callable

from pyspark import cloudpickle


class PrePickledFunction:
    """A function that is not pickled anew for each job, while all cores wait.

    Tasks receive the function itself, as it was when this was made.
    """

    def __init__(self, function: Callable):
        self._function = function
        self._pickled = cloudpickle.dumps(function)

    def __call__(self, *args, **kwargs):
        return self._function(*args, **kwargs)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)
