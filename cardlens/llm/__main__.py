"""Entry point for running the text operator CLI with ``python -m cardlens.llm`` or ``spark-submit``."""

from cardlens.llm.cli import main

main()
