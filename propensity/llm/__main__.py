"""The command line of the corpus jobs: ``python -m propensity.llm JOB --input SOURCE --output FOLDER``."""

from propensity.cli import discover_jobs, main
from propensity.llm import jobs as corpus_jobs

if __name__ == "__main__":
    main(offered=discover_jobs([corpus_jobs]))
