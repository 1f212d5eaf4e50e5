"""Entry point for ``python -m shelfrank.llm`` and for ``spark-submit``."""

from shelfrank.llm.cli import main

if __name__ == "__main__":
    main()
