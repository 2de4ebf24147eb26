"""Composable DataFrame operators (use with ``df.transform``)."""
from stockframe.operators.shapes import dataset_shapes
from stockframe.operators.versions import latest_version

__all__ = [
    "dataset_shapes",
    "latest_version",
]
