"""Entry point for ``python -m cellframe.llm``, which runs the CLI with the corpus jobs."""

import sys

from cellframe.cli import main
from cellframe.llm import jobs
from cellframe.plans.catalog import discover_jobs

if __name__ == "__main__":
    sys.exit(main(jobs=discover_jobs(jobs)))
