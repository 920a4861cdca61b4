"""Entry point for ``python -m ipanchor`` and ``spark-submit``."""

from ipanchor.cli import main

if __name__ == "__main__":
    main()
