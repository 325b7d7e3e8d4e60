"""The entry point for ``python -m flagfall.llm`` and for ``spark-submit``."""

from flagfall.llm.cli import main

if __name__ == "__main__":
    main()
