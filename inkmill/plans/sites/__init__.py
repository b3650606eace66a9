"""Extract records from review site responses, store them and report on them."""
