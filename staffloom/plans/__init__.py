"""Reports and jobs on the staff database and the order book, one package per subject.

Each takes a session and an input folder and returns a DataFrame. Those that write tables also take an
output folder; see ``staffloom.sources.warehouse``. A ``.sql`` file of the same name states the result in
plain SQL for DuckDB, and the tests hold the two against each other.
"""
