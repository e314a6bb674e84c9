"""Entry point for ``python -m shelfgauge``. Can also be passed to ``spark-submit``."""

from shelfgauge.cli import main

if __name__ == "__main__":
    main()
