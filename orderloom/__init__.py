"""Orderloom: a Spark pipeline that builds a clean order lines table from raw customer, order and item exports."""

import logging

__version__ = "0.1.0"

logging.getLogger(__name__).addHandler(logging.NullHandler())
