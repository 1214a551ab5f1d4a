"""Entry point for ``python -m dewline`` and ``spark-submit``."""

from dewline.cli import main

if __name__ == "__main__":
    main()
