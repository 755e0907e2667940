"""End-to-end jobs: the three lending marts and the jobs around them."""
