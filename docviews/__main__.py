"""CLI entry point for ``python -m docviews`` and spark-submit."""

from docviews.cli import main

if __name__ == "__main__":
    main()
