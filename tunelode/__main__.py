"""Entry point for ``python -m tunelode`` and ``spark-submit``."""

from tunelode.cli import main

if __name__ == "__main__":
    main()
