"""CLI entry point: ``python -m tasteloom JOB INPUT OUTPUT [--set NAME=VALUE ...]``."""

from tasteloom.cli import main

if __name__ == "__main__":
    main()
