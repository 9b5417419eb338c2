"""CLI entry point. Run ``python -m watchfloor --help`` to list the commands."""

from watchfloor.cli import main

if __name__ == "__main__":
    main()
