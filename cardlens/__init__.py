"""Card-transaction warehousing, reporting and fraud analytics on Spark.

Jobs in ``cardlens.plans`` and ``cardlens.streaming`` load tables into a ``Warehouse``. The analyses in the other
packages read a ``Star``, its ``Rollups`` or staging rows, and return DataFrames.
"""

from cardlens.reports.rollups import Rollups
from cardlens.session import build_session
from cardlens.sources.warehouse import Warehouse
from cardlens.star.model import Star

__all__ = ["Rollups", "Star", "Warehouse", "build_session"]
__version__ = "0.1.0"
