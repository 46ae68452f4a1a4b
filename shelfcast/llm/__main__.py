"""Entry point for ``python -m shelfcast.llm`` and for ``spark-submit``."""

from shelfcast.llm.cli import main

if __name__ == "__main__":
    main()
