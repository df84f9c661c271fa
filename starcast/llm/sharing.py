"""Broadcasting of size-bounded models to the executors."""

from typing import Any

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


class _CloudpickleWrapper:
    """Serialises a value with cloudpickle and unpickles as the value itself.

    Broadcasts use plain pickle, which would not ship this package's class definitions to the executors.
    """

    def __init__(self, value: Any):
        self._value = value

    def __reduce__(self) -> tuple:
        return cloudpickle.loads, (cloudpickle.dumps(self._value),)


def share(value: Any) -> Broadcast:
    """Broadcast a value together with its code. The caller is responsible for bounding its size."""
    return SparkSession.active().sparkContext.broadcast(_CloudpickleWrapper(value))
