"""Table builders: pure transformations from raw records to dimension, fact and mart tables."""
