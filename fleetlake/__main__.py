"""CLI entry point for ``python -m fleetlake`` and ``spark-submit``."""

from fleetlake.cli import main

if __name__ == "__main__":
    main()
