"""Entry point for running the corpus jobs with ``python -m valuelink.llm`` or ``spark-submit``."""

from valuelink.llm.cli import main

if __name__ == "__main__":
    main()
