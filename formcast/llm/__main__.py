"""CLI entry point for the corpus jobs: ``python -m formcast.llm JOB DATA_DIR``."""

from formcast.catalog import discover_jobs
from formcast.cli import main
from formcast.llm import jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(jobs))
