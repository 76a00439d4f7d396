"""Entry point for the text commands, run with ``python -m closebell.llm`` or ``spark-submit``."""

from closebell.llm.cli import main

if __name__ == "__main__":
    main()
