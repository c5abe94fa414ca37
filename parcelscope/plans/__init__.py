"""Entry points that run on a directory of input tables, grouped by subject area.

Every plan is a function `(spark, data_dir) -> DataFrame`. Plans that write output also take
`out_dir`, which defaults to a new directory under `spark.checkpoint.dir`.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

Plan = Callable[..., DataFrame]


def all_plans() -> dict[str, Plan]:
    """Discover the plans in all subpackages and return them keyed by name."""
    packages = [info.name for info in pkgutil.iter_modules(__path__) if info.ispkg]
    modules = [import_module(f"{__name__}.{name}") for name in packages]
    return {
        name: plan
        for module in modules
        for name, plan in vars(module).items()
        if inspect.isfunction(plan)
        and plan.__module__ == module.__name__
        and name[0] != "_"
    }
