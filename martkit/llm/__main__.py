"""CLI entry point for the corpus jobs: ``python -m martkit.llm JOB DATA_DIR [options]``."""

from martkit.cli import main
from martkit.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
