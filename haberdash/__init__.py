"""Spark jobs for a multi-store clothing retailer: catalog, stock, orders and payments."""

import sys

from pyspark import cloudpickle

from haberdash.session import build_session
from haberdash.sources.shop import Shop

__all__ = ["Shop", "build_session"]

# Pickle this package's functions by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
