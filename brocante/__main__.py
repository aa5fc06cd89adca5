"""Entry point for ``python -m brocante`` and for ``spark-submit``."""

from brocante.cli import main

if __name__ == "__main__":
    main()
