"""Order fulfilment and multi-warehouse inventory analytics on Apache Spark."""

from stowline.config import Edition, Rules
from stowline.sources.snapshot import Snapshot

__all__ = ["Edition", "Rules", "Snapshot"]
