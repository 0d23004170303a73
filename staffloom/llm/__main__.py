"""Run one of the ``queries`` on a corpus directory and write its result as Parquet."""

import argparse

from staffloom.llm import queries
from staffloom.session import build_session
from staffloom.sources.scratch import scratch_scope

if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        prog="staffloom.llm", description="Apply one operator to a corpus folder."
    )
    parser.add_argument("query", choices=queries.__all__)
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and the other tables"
    )
    parser.add_argument("output", help="a new Parquet folder")
    arguments = parser.parse_args()
    with scratch_scope():
        getattr(queries, arguments.query)(
            build_session(), arguments.corpus
        ).write.parquet(arguments.output)
