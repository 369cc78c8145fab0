"""Entry point for running the corpus jobs with ``python -m rosterflow.llm`` or ``spark-submit``."""

from rosterflow import cli
from rosterflow.llm import jobs

if __name__ == "__main__":
    cli.main(offered=cli.find_jobs_in_modules(jobs))
