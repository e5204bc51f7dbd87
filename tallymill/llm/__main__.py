"""CLI entry point for the text jobs: ``python -m tallymill.llm JOB --data-dir TABLES``."""

from tallymill.cli import main
from tallymill.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
