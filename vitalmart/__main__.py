"""Entry point for ``python -m vitalmart`` and ``spark-submit``."""

from vitalmart.cli import main

if __name__ == "__main__":
    main()
