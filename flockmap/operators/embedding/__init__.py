"""UMAP (McInnes, Healy and Melville, 2018) as a pipeline of Spark jobs.

``graph`` builds the weighted nearest-neighbor graph, ``graph_blocks`` partitions it into blocks
that exchange boundary values, ``spectral`` initializes the layout, ``layout`` optimizes it, and
``model`` embeds new rows. ``search`` orchestrates these for one configuration or a grid search.
"""

from flockmap.operators.embedding.graph import fuzzy_graph, calibrate_neighbors
from flockmap.operators.embedding.model import EmbeddingModel, total_variance
from flockmap.operators.embedding.settings import (
    EmbeddingGrid,
    EmbeddingSettings,
    Trial,
)

__all__ = [
    "EmbeddingGrid",
    "EmbeddingModel",
    "EmbeddingSettings",
    "Trial",
    "fuzzy_graph",
    "total_variance",
]
