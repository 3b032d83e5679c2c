"""Run one corpus query from the command line."""

import argparse
import inspect

from quotelake.llm import queries
from quotelake.session import build_session


def main() -> None:
    """Parse the command-line arguments, run the query and write its result as Parquet."""
    functions = inspect.getmembers(queries, inspect.isfunction)
    queries_by_name = {
        name: query for name, query in functions if query.__module__ == queries.__name__
    }
    parser = argparse.ArgumentParser(prog="quotelake.llm", description=queries.__doc__)
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument("corpus", help="path or URI of the corpus folder")
    parser.add_argument("output", help="new folder for the result as Parquet")
    args = parser.parse_args()
    queries_by_name[args.query](build_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
