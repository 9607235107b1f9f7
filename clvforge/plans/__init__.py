"""End-to-end jobs: the full refresh of the star schema and its run record."""
