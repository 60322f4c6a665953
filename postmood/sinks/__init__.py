"""Writers for scored batches: JSON Lines directories, search-index documents, topics."""
