"""Entry point for ``python -m phrasemill`` and ``spark-submit``."""

from phrasemill.cli import main

main()
