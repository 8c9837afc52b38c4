"""Entry point for ``python -m stowline`` and ``spark-submit stowline/__main__.py``."""

from stowline.cli import main

if __name__ == "__main__":
    main()
