"""Training-data operators: counting, cleaning, deduplicating, formatting and packing text corpora."""
