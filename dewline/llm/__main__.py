"""Entry point for ``python -m dewline.llm`` and ``spark-submit``."""

from dewline.llm.cli import main

if __name__ == "__main__":
    main()
