"""Command-line entry point for the corpus jobs: ``python -m watchfloor.llm``."""

from watchfloor.llm.cli import main

if __name__ == "__main__":
    main()
