"""Entry point for ``python -m civicpanel`` and ``spark-submit``."""

from civicpanel.cli import main

if __name__ == "__main__":
    main()
