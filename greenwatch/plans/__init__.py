"""End-to-end jobs: each takes a session and the folder holding the input
tables (``observations``, ``catalog_pages``, ``existing_files`` and
``tile_layout`` as Parquet) plus its parameters, and returns a DataFrame."""
