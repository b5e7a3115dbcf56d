"""Turn periodic full snapshots into a clean, auditable version history with PySpark."""

from snaphist.registry import REGISTRY
from snaphist.spec import INCREMENTAL, INITIAL, Field, Kind, Rules, SnapshotSpec

__all__ = [
    "INCREMENTAL",
    "INITIAL",
    "REGISTRY",
    "Field",
    "Kind",
    "Rules",
    "SnapshotSpec",
]
