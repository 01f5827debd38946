"""CLI entry point. Run `python -m epiloom` or pass this file to `spark-submit`."""

from epiloom.cli import main

if __name__ == "__main__":
    main()
