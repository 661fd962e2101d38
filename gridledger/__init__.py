"""Load, repair and report on power plant, generator and monthly generation data with Spark."""

from gridledger.sources.folder import DataFolder
from gridledger.sources.warehouse import Warehouse

__all__ = ["DataFolder", "Warehouse"]
__version__ = "0.1.0"
