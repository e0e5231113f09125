"""Entry point for running corpus jobs with ``python -m monthlake.llm`` or ``spark-submit``."""

from monthlake.llm.cli import main

if __name__ == "__main__":
    main()
