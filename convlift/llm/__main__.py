"""Command-line entry point for the corpus jobs: ``python -m convlift.llm <job> --data <folder>``."""

from convlift.cli import main
from convlift.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
