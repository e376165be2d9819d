"""Card-transaction analytics on Spark: loading, profiling, reconciliation, historical features and fraud models."""

from cardtrail.schema import Roles
from cardtrail.session import get_spark

__all__ = ["Roles", "get_spark"]
__version__ = "0.1.0"
