"""CLI entry point: ``python -m shelfcast`` or ``spark-submit shelfcast/__main__.py``."""

from shelfcast.cli import main

if __name__ == "__main__":
    main()
