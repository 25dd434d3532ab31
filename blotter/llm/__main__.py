"""``python -m blotter.llm``: run one of the corpus jobs."""

from blotter.cli import discover_jobs, main
from blotter.llm import jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(jobs))
