"""Command-line entry point for the corpus jobs: ``python -m songshelf.llm``."""

from songshelf.cli import main
from songshelf.llm import jobs
from songshelf.plans.registry import collect_public_functions

if __name__ == "__main__":
    main(jobs=collect_public_functions(jobs), program="songshelf.llm")
