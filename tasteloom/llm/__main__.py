"""CLI entry point for the corpus jobs: ``python -m tasteloom.llm JOB INPUT OUTPUT``."""

from tasteloom.cli import main
from tasteloom.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
