"""Declaring a stage's parameters."""

from collections.abc import Callable

from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable


def declare_param(name: str, meaning: str, converter: Callable | None = None) -> Param:
    return Param(Params._dummy(), name, meaning, converter)


class Stage(Params, DefaultParamsReadable, DefaultParamsWritable):
    """Takes its parameters as keywords, starts from its `DEFAULTS`, and is saved as those parameters.

    None stands for the default. MLlib would save it as a value, and then fail to load it.
    """

    DEFAULTS: dict = {}

    def __init__(self, **values):
        super().__init__()
        self._setDefault(**self.DEFAULTS)
        self.setParams(**values)

    def setParams(self, **values) -> "Stage":
        for name in values:
            self.clear(self.getParam(name))
        return self._set(
            **{name: value for name, value in values.items() if value is not None}
        )
