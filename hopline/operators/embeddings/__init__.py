"""Node embeddings: training, clustering, similarity search and layout."""
