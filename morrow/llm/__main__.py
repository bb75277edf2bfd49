"""The command line: ``python -m morrow.llm QUERY DATA_DIR [--output-dir DIR]``."""

from morrow import llm
from morrow.cli import discover_jobs, main
from morrow.llm import queries

if __name__ == "__main__":
    main(jobs=discover_jobs(queries), package=llm)
