"""Entry point for ``python -m laketrail`` and ``spark-submit``."""

from laketrail.cli import main

if __name__ == "__main__":
    main()
