"""Training-data preparation: filtering, deduplication, packing and token files for text corpora."""
