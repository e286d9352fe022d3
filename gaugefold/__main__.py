"""Entry point for ``python -m gaugefold`` and application script for ``spark-submit``."""

from gaugefold.cli import main

if __name__ == "__main__":
    main()
